"""Find benchmark passages inside documents by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.text import stored

WINDOW = 13
# Characters of benchmark text searched for in one pass; more text takes more passes.
BLOCK_CHARS = 4_000_000

# Bytes of words stay (A-Z lower-cased), all others become spaces.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

_FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class PatternTable:
    """Shift table and suffix buckets for windows of one length.

    The shift of a block (two words, or one for one-word windows) is the
    distance from its last place in any window to that window's end: the
    search may skip so many words.  At shift zero the block ends some window;
    its bucket lists the windows to compare, by their first word.
    """

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[bytes, list]] = defaultdict(lambda: defaultdict(list))

    def add(self, words: list[bytes], start: int, item: str) -> None:
        end = start + self.length
        for stop in range(start + self.block, end + 1):
            key = tuple(words[stop - self.block:stop])
            self.shift[key] = min(self.shift.get(key, self.skip), end - stop)
        self.buckets[tuple(words[end - self.block:end])][words[start]].append((words, start, item))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, str]]:
        """Yield (start, item) for every window that occurs."""
        shift, skip, block, length = self.shift.get, self.skip, self.block, self.length
        at, n = length, len(words)
        while at <= n:
            key = (words[at - 2], words[at - 1]) if block == 2 else (words[at - 1],)
            if step := shift(key, skip):
                at += step
                continue
            start = at - length
            for other, begin, item in self.buckets[key].get(words[start], ()):
                if words[start:at] == other[begin:begin + length]:
                    yield start, item
            at += 1


def pattern_tables(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[PatternTable]:
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            tables.setdefault(length, PatternTable(length)).add(words, start, item)
    for table in tables.values():
        table.buckets = {k: dict(v) for k, v in table.buckets.items()}
    return list(tables.values())


def search(words: list[bytes], tables: list[PatternTable]) -> tuple[list[dict], list[str]]:
    """Merged word spans covered by windows, and the items they belong to."""
    found = sorted((start, start + t.length, item) for t in tables for start, item in t.find(words))
    spans: list[dict] = []
    for start, end, _ in found:
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    return spans, sorted({item for *_, item in found})


def _finder(tables):
    @F.pandas_udf(_FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            rows.append((len(words), *search(words, tables.value)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])
    return find


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            text: str = "text", result: str = "overlap") -> DataFrame:
    """Add a struct column with the benchmark passages in each document.

    Its fields: ``n_words``, ``spans`` (disjoint word ranges inside any
    occurrence of a window), ``n_hit`` (words in them) and ``items`` (ids, as
    sorted strings).  A window is ``window`` consecutive words of an item, or
    all words of a shorter one.  Null and empty texts have no words and match
    nothing; repeated documents are treated alike; a benchmark item without an
    id is reported under the empty id.  All other columns pass unchanged; a
    column already named ``result`` is replaced.

    The benchmark is cut into blocks of bounded size by a hash of its rows.
    Each block is searched for in a pass of its own, so a worker holds one
    block at a time.  All passes but the last write only what they find, by a
    digest of the text; the last one joins it.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1

    def finder(block: int):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        return _finder(spark.sparkContext.broadcast(pattern_tables([tuple(r) for r in rows], window)))

    digest, last, earlier = F.sha2(F.col(text), 256), f"{result}__last", f"{result}__earlier"
    out = documents.withColumn(last, finder(blocks - 1)(F.col(text)))
    spans, names = F.col(f"{last}.spans"), F.col(f"{last}.items")
    if blocks > 1:
        found = reduce(DataFrame.union, [stored(
            documents.select(digest.alias("digest"), finder(b)(F.col(text)).alias("f"))
            .where(F.size("f.items") > 0).select("digest", "f.spans", "f.items").distinct(), "benchmark-block")
            for b in range(blocks - 1)])
        found = found.groupBy("digest").agg(F.struct(
            F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items")).alias(earlier))
        out = out.join(found.withColumnRenamed("digest", f"{result}__digest"), digest == F.col(f"{result}__digest"), "left")
        spans = F.concat(spans, F.coalesce(F.col(f"{earlier}.spans"), F.array()))
        names = F.concat(names, F.coalesce(F.col(f"{earlier}.items"), F.array()))
    spans = F.array_sort(spans)
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("until")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["until"]))).alias("n"),
            F.greatest(acc["until"], s["end"]).alias("until")),
        lambda acc: acc["n"])
    return out.withColumn(result, F.struct(
        F.col(f"{last}.n_words").alias("n_words"), covered.alias("n_hit"), spans.alias("spans"),
        F.array_sort(F.array_distinct(names)).alias("items"),
    )).drop(last, earlier, f"{result}__digest")


def is_contaminated(overlap: str = "overlap"):
    """At least one word in twenty lies inside a benchmark passage."""
    hit, words = F.col(f"{overlap}.n_hit"), F.col(f"{overlap}.n_words")
    return (hit > 0) & (20 * hit >= words)

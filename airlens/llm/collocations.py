"""Mine phrases whose words keep company: exact counts by direct-address tiling.

A task numbers its words by frequency.  Pairs of neighbours then fall into the
tiles of a square table; a well-filled tile is counted by one dense
``bincount``, the pairs of all others are sorted.  Frequent pairs are numbered
again by frequency and paired with the next word, which counts phrases of
three words, and once more for four.

A phrase can only be frequent if all its parts are.  So each length has a pass
of its own, and a bit table of fixed size, filled from the counts of the
length before, tells the tasks which parts may be frequent.  It may let a rare
phrase through, which the exact counts then drop, but never stops a frequent one.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.text import stored

MAX_WORDS = 4
# Characters of text counted together in one task.
CHUNK_CHARS = 3_000_000
# The most frequent numbers make up a square of tiles, which are counted densely if one cell in so many is hit.
TILE, SIDE, DENSE = 512, 8, 8
# Bits of the table of possibly frequent phrases (8 MB), whatever the input.
TABLE_BITS = 1 << 26

# Bytes of words stay (A-Z lower-cased); marks that end a piece become full stops, tabs become spaces.
_BYTES = bytes(c + 32 if 65 <= c <= 90 else 46 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))


@dataclass
class Words:
    """The words of many texts in a row: numbers from 1 into ``names``; 0 marks the end of a piece."""

    numbers: np.ndarray
    names: pa.Array
    langs: pa.Array
    hashes: np.ndarray


def _word_hashes(lang: str, words: Iterable[str]) -> np.ndarray:
    start = zlib.crc32(lang.encode() + b"\t")
    return np.array([zlib.crc32(w.encode(), start) for w in words], np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a phrase from those of its first words and its last one."""
    out = (left * np.uint64(0x9E3779B97F4A7C15)) ^ right
    return (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def _places(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(32))) % np.uint64(TABLE_BITS)).astype(np.int64)


def number_words(texts: dict[str, list[str]]) -> Words:
    """Number the words of each language's texts."""
    numbers, names, langs, hashes, n = [], [], [], [], 0
    for lang, some in texts.items():
        text = "\n".join([*some, ""]).encode().translate(_BYTES).replace(b".", b" . ")
        words = pc.ascii_split_whitespace(pa.array([text], pa.large_string())).flatten().dictionary_encode()
        known = words.dictionary.to_pylist()
        number = np.arange(n + 1, n + len(known) + 1)
        number[[k for k, w in enumerate(known) if w in ("", ".")]] = 0
        numbers.append(number[words.indices.to_numpy()])
        names.append(words.dictionary)
        langs.append(pa.repeat(pa.scalar(lang, pa.string()), len(known)))
        hashes.append(_word_hashes(lang, known))
        n += len(known)
    return Words(np.concatenate(numbers), pa.concat_arrays(names), pa.concat_arrays(langs), np.concatenate(hashes))


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, sorted, as left << 32 | right, with their counts; frequent numbers are expected to be small."""
    a, b = left // TILE, right // TILE
    tile = np.where((a < SIDE) & (b < SIDE), a * SIDE + b, SIDE * SIDE)
    dense = np.bincount(tile, minlength=SIDE * SIDE + 1) * DENSE >= TILE * TILE
    dense[-1] = False
    keys, counts = [], []
    for k in np.flatnonzero(dense):
        here = np.flatnonzero(tile == k)
        found = np.bincount(left[here] % TILE * TILE + right[here] % TILE, minlength=TILE * TILE)
        (cells,) = np.nonzero(found)
        keys.append((k // SIDE * TILE + cells // TILE) << 32 | (k % SIDE * TILE + cells % TILE))
        counts.append(found[cells])
    rare = ~dense[tile]
    sparse = np.unique(left[rare] << 32 | right[rare], return_counts=True)
    keys, counts = np.concatenate([*keys, sparse[0]]), np.concatenate([*counts, sparse[1]])
    order = np.argsort(keys)
    return keys[order], counts[order]


def count_phrases(words: Words, length: int, tables: list[np.ndarray]) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Languages, phrases and counts of the phrases of ``length`` words whose parts may all be frequent.

    ``tables`` holds one bit table for each shorter length.
    """
    numbers, hashes = words.numbers, words.hashes  # of the phrases of k words, by the place where they start
    counts = np.bincount(numbers, minlength=len(hashes) + 1)[1:]
    parts = np.arange(len(hashes))[:, None]  # the words of each phrase
    for k, table in enumerate(tables[:length - 1], 1):
        places = _places(hashes)
        frequent = (table[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
        order = np.argsort(-counts, kind="stable")
        order = order[frequent[order]]
        rank = np.zeros(len(hashes) + 1, np.int64)
        rank[order + 1] = np.arange(1, len(order) + 1)
        numbers, parts, hashes = rank[numbers], parts[order], hashes[order]
        if k == 1:
            last, last_parts, last_hashes = numbers, parts, hashes
        starts = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        left, right = numbers[starts], last[starts + k]
        pairs, counts = count_pairs(left, right)
        a, b = (pairs >> 32) - 1, (pairs & 0xFFFFFFFF) - 1
        parts, hashes = np.concatenate((parts[a], last_parts[b]), axis=1), _joined(hashes[a], last_hashes[b])
        if k < length - 1:
            numbers = np.zeros(len(last), np.int64)
            numbers[starts] = np.searchsorted(pairs, left << 32 | right) + 1
    used = np.flatnonzero(counts)
    parts = parts[used]
    phrases = pc.binary_join_element_wise(*(words.names.take(pa.array(p)) for p in parts.T), pa.scalar(" ", words.names.type))
    return words.langs.take(pa.array(parts[:, 0])), phrases, counts[used]


def _partial_counts(length: int, tables):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = defaultdict(list), 0

        def result():
            langs, phrases, counts = count_phrases(number_words(texts), length, tables.value)
            return pa.RecordBatch.from_arrays([langs, phrases.cast(pa.string()), pa.array(counts)], ["lang", "phrase", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts[lang].append(text.as_py())
                size += len(texts[lang][-1])
                if size >= CHUNK_CHARS:
                    yield result()
                    texts, size = defaultdict(list), 0
        if texts:
            yield result()
    return count


def _table_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of each phrase (lang, phrase) in the bit table, from 1 on."""
    for batch in batches:
        if batch.num_rows:
            langs, phrases = (column.to_pylist() for column in batch.columns)
            first, *others = (np.concatenate([_word_hashes(lang, [w]) for lang, w in zip(langs, words)])
                              for words in zip(*(p.split(" ") for p in phrases)))
            yield pa.RecordBatch.from_arrays([pa.array(_places(reduce(_joined, others, first)) + 1)], ["place"])


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """One bit for each hash value of the phrases (lang, phrase), all of equal length."""
    places = phrases.select("lang", "phrase").mapInArrow(_table_places, "place long")
    parts = places.groupBy(F.bitmap_bucket_number("place")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def phrase_counts(documents: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n, length) of all phrases of one to four words found ``least`` times, and (lang, n) of all words."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sc, tables, found = documents.sparkSession.sparkContext, [], []
    for length in range(1, MAX_WORDS + 1):
        counts = texts.mapInArrow(_partial_counts(length, sc.broadcast(tables)), "lang string, phrase string, n long")
        counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        if length == 1:
            counts = stored(counts, "word-counts")
            totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
        frequent = stored(counts.where(F.col("n") >= least).withColumn("length", F.lit(length)), "phrase-counts")
        found.append(frequent)
        if length < MAX_WORDS:
            tables = [*tables, _bit_table(frequent)]
    return reduce(DataFrame.union, found), totals


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def mine_collocations(documents: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` collocations of each language in ``documents`` (lang, text).

    Texts are lower-cased (A-Z only) and cut into pieces at punctuation and
    line ends; phrases of two to four words that occur ``least`` times within
    pieces are candidates.  Cut in two, a phrase scores two million times its
    count over the sum of its parts' counts; its weakest cut decides (the
    first of equal ones).  A phrase is left out if a longer candidate holds it
    and is at least ``covered_percent`` in a hundred as frequent.

    Returns lang, rank, phrase, a (its count), l and r (its parts' counts), n
    (all words of the language) and score.  Equal scores are ranked by count,
    then by phrase.  Texts without a language count as ``und``; null and empty
    texts have no words; repeated rows count again; other columns are ignored.
    """
    counts, totals = phrase_counts(documents, least)
    words = F.split("phrase", " ")
    candidates = counts.where("length > 1").select("lang", "phrase", F.col("n").alias("a"), "length", words.alias("words"))
    cuts = candidates.select("lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("first"),
                       _part(F.col("words"), F.col("k") + 1, F.col("length") - F.col("k")).alias("rest"))
    parts = counts.select("lang", "phrase", "n")
    cuts = (cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"])
            .join(parts.toDF("lang", "rest", "r"), ["lang", "rest"]))
    score = F.expr("2000000BD * a div (l + r)")  # decimals: the product may pass 64 bits
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.expr("""flatten(transform(sequence(2, length - 1), m ->
        transform(sequence(1, length - m + 1), i -> array_join(slice(words, i, m), ' '))))""")
    longer = (candidates.where("length > 2").select("lang", F.explode(inside).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

"""Link documents whose word shingles overlap, by prefix groups and signature trees.

Two sets with a Jaccard similarity of at least 0.75 share one of the first
quarter of their shingles in any common order (the prefix).  Documents that
share a prefix shingle form a group; inside it a signature tree finds the
members whose bitmaps and sizes allow a link.  Documents tied like this form
clusters, in which another tree leads to the pairs that whole sets decide.
Only as many ties and links are written as there are members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from airlens.functions.graph import connected_components
from airlens.functions.joins import broadcast_if_small
from airlens.llm.text import stored

WIDTH = 5
# Least similarity in percent.
SIMILARITY = 75
# Documents sampled to find shingles that are better looked at last.  The order
# changes the work only: the prefix rule holds for every order.
ORDER_SAMPLE = 5_000
ORDER_SHINGLES = 100_000
# Members of a group compared in one task.
CELL_ROWS = 4_096
CELL_SHINGLES = 8_000_000
FAN_OUT = 8
CELL = ["shingle", "size_class", "i", "j"]

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# A random odd number for each byte; A-Z count as a-z, and white space is 0.
_CODES = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_CODES[[9, 10, 11, 12, 13, 32]] = 0


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, in text order.

    Bytes are weighted by powers of one number and summed up once; a word's
    hash is the difference of two sums, moved back to power 0.
    """
    codes = _CODES[np.frombuffer(text.encode(), np.uint8)]
    edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * np.cumprod(np.full(len(codes), _MIX)), out=sums[1:])
    return (sums[ends] - sums[starts]) * np.cumprod(np.full(len(codes), _BACK))[starts]


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles."""
    codes = word_hashes(text or "")
    if not len(codes):
        return codes
    codes ^= codes >> np.uint64(32)
    width = min(WIDTH, len(codes))
    out = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ codes[i:len(codes) - width + i + 1]) * _MIX
        out ^= out >> np.uint64(29)
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


def _width(n: int) -> int:
    """Bits for ``n`` shingles: a power of two of at least twice as many."""
    return max(64, 1 << (2 * n - 1).bit_length())


def _bitmap(found: np.ndarray, width: int) -> bytes:
    """One bit per shingle."""
    bits = np.zeros(width, bool)
    bits[found & np.uint64(width - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _set_id(found: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes())


def _sketches(late):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = late.value
        for batch in batches:
            sizes, sets, bitmaps, prefixes = [], [], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found = shingles(text.as_py())
                n = len(found)
                sizes.append(n)
                sets.append(_set_id(found) if n else str(doc_id).encode())  # blank texts are no copies of each other
                bitmaps.append(_bitmap(found, _width(n)) if n else b"")
                if len(last):
                    wait = last[np.searchsorted(last, found).clip(max=len(last) - 1)] == found
                    found = np.concatenate((found[~wait], found[wait]))
                prefixes.append(found[:n - (SIMILARITY * n + 99) // 100 + 1 if n else 0].view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                pa.array(bitmaps, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n", "set_id", "bits", "prefix"])
    return sketch


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t.as_py()).view(np.int64) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def frequent_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles that many sampled documents share, at most ``ORDER_SHINGLES``."""
    every = documents.count() // ORDER_SAMPLE + 1
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    rows = (sample.mapInArrow(_sets, "doc_id long, shingles array<long>").select(F.explode("shingles").alias("s"))
            .groupBy("s").count().where("count >= 5").orderBy(F.desc("count"), "s").limit(ORDER_SHINGLES).collect())
    return np.sort(np.array([r["s"] for r in rows], np.int64).view(np.uint64))


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    return np.bitwise_or.reduce(bits.reshape(-1, words), axis=0)


def may_link(bits_a, bits_b, n_a, n_b) -> np.ndarray:
    """False where the bits that differ prove too small an overlap."""
    apart = np.bitwise_count(bits_a ^ bits_b).sum(axis=-1, dtype=np.int64)
    shared = (n_a + n_b - apart) // 2  # each differing bit is a shingle of one set alone
    return (100 + SIMILARITY) * shared >= SIMILARITY * (n_a + n_b)


class SignatureTree:
    """Nodes hold the OR of their members' bitmaps, their range of sizes and the component they share, if one."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, component: np.ndarray):
        spare = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)  # shingles beyond one per bit
        self.levels = [(bits, sizes, sizes, spare, component)]
        while len(self.levels[-1][0]) > FAN_OUT:
            bits, low, high, spare, component = self.levels[-1]
            at = np.arange(0, len(bits), FAN_OUT)
            first, last = np.minimum.reduceat(component, at), np.maximum.reduceat(component, at)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at),
                                np.where(first == last, first, -1)))

    def pairs(self, step: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Member pairs of different components that may be linked, by a walk over pairs of nodes."""
        top = len(self.levels) - 1
        a, b = np.triu_indices(len(self.levels[top][0]))
        todo = [(top, a, b)]
        while todo:
            level, a, b = todo.pop()
            if len(a) > step:
                todo.append((level, a[step:], b[step:]))
                a, b = a[:step], b[:step]
            bits, low, high, spare, component = self.levels[level]
            keep = (component[a] != component[b]) | (component[a] < 0)
            keep &= 100 * high[a] >= SIMILARITY * low[b]
            keep &= 100 * high[b] >= SIMILARITY * low[a]
            a, b = a[keep], b[keep]
            if level == 0:
                keep = may_link(bits[a], bits[b], low[a], low[b])
                yield a[keep], b[keep]
                continue
            most = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b])
            keep = (100 + SIMILARITY) * most >= SIMILARITY * (low[a] + low[b])
            a, b = a[keep], b[keep]
            if not len(a):
                continue
            below = len(self.levels[level - 1][0])
            i, j = np.divmod(np.arange(FAN_OUT * FAN_OUT), FAN_OUT)
            x, y = (a[:, None] * FAN_OUT + i).ravel(), (b[:, None] * FAN_OUT + j).ravel()
            inside = (x < below) & (y < below) & (x < y if level == 1 else x <= y)
            todo.append((level - 1, x[inside], y[inside]))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least number reachable from each of ``n`` numbers over the links (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _by_cell(compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], keys: list[str]):
    """Apply ``compare`` to each cell of rows sorted by ``keys``; a cell may run on into the next batch."""
    def links(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        found = [compare(t) for t in tables if t.num_rows > 1]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([f[k] for f in found]).astype(np.int64)) for k in (0, 1)], ["a", "b"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            at = np.stack([rows[k].to_numpy() for k in keys])
            starts = [0, *(np.flatnonzero((at[:, 1:] != at[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]
            cells = [rows.slice(i, j - i) for i, j in zip(starts, starts[1:])]
            if last == at[:, 0].tolist():
                held.append(cells.pop(0))
            if cells:
                yield from links([pa.concat_tables(held).combine_chunks()] if held else [])
                yield from links(cells[:-1])
                held, last = cells[-1:], at[:, -1].tolist()
        if held:
            yield from links([pa.concat_tables(held).combine_chunks()])
    return walk


def _candidates(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ties each member of a cell to the least one it may be linked with over others: one row a member at most."""
    held = [np.frombuffer(b, np.uint64) for b in cell["bits"].to_pylist()]
    width = min(map(len, held))
    bits = np.stack([b if len(b) == width else _fold(b, width) for b in held])
    root = np.arange(len(bits))
    for a, b in SignatureTree(bits, cell["n"].to_numpy(), cell["component"].to_numpy()).pairs():
        root = _roots(len(root), np.concatenate((root, a)), np.concatenate((np.arange(len(root)), b)))
    rep, tied = cell["rep"].to_numpy(), root != np.arange(len(root))
    return rep[root[tied]], rep[tied]


def _exact_links(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Links between the documents of a cell, by whole shingle sets; only those that join two groups are given."""
    texts = {}
    for rep, doc_id, set_id, text in zip(*(cell[k].to_pylist() for k in ("rep", "doc_id", "set_id", "text"))):
        if rep not in texts and _set_id(found := shingles(text)) == set_id:  # rows that share an id may have other texts
            texts[rep] = doc_id, found
    if len(texts) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    doc_ids, sets = np.array([d for d, _ in texts.values()]), [s for _, s in texts.values()]
    sizes = np.array(list(map(len, sets)))
    width = _width(int(np.median(sizes)))
    bits = np.stack([np.frombuffer(_bitmap(s, width), np.uint64) for s in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    mark = np.zeros(max(int(c.max()) for c in codes) + 1, bool)
    group, links = np.arange(len(sets)), []
    for a, b in SignatureTree(bits, sizes, group).pairs():
        for x in np.unique(a[group[a] != group[b]]).tolist():
            others = b[a == x]
            others = others[group[others] != group[x]].tolist()
            mark[codes[x]] = True
            shared = [np.count_nonzero(mark[codes[y]]) for y in others]
            mark[codes[x]] = False
            for y, n in zip(others, shared):
                if group[x] != group[y] and (100 + SIMILARITY) * n >= SIMILARITY * (sizes[x] + sizes[y]):
                    group[group == group[y]] = group[x]
                    links.append((x, y))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return doc_ids[a], doc_ids[b]


@F.pandas_udf(BooleanType())
def _signatures_allow(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    out = []
    for x, y, n, m in zip(a, b, n_a, n_b):
        words = min(len(x), len(y)) // 8
        out.append(bool(may_link(*(_fold(np.frombuffer(v, np.uint64), words) for v in (x, y)), n, m)))
    return pd.Series(out, dtype=bool)


def _alike(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sizes and signatures allow a link."""
    side = sketches.select("rep", "n", "bits")
    both = pairs.where("a < b").distinct().join(side.toDF("a", "n_a", "bits_a"), "a").join(side.toDF("b", "n_b", "bits_b"), "b")
    return both.where((100 * F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b"))
                      & _signatures_allow("bits_a", "bits_b", "n_a", "n_b")).select("a", "b")


def _verified(clusters: DataFrame, sketches: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) by ``doc_id`` inside clusters (node, component) of documents that may be linked.

    The text of each member moves to its cluster once; a large cluster is cut
    into parts, and each two parts meet in one task.
    """
    members = stored(clusters.join(sketches.select("rep", "n", "doc_id", "set_id"), F.col("node") == F.col("rep"))
                     .select("component", "rep", "n", "doc_id", "set_id"), "cluster-members")
    parts = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / CELL_ROWS, F.sum("n") / CELL_SHINGLES)).alias("parts"))
    members = members.join(parts, "component").withColumn("mine", F.pmod(F.xxhash64("rep"), F.col("parts")))
    texts = documents.join(broadcast_if_small(members.drop("n")), "doc_id")
    cells = texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "component", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "rep", "doc_id", "set_id", "text")
    keys = ["component", "i", "j"]
    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_by_cell(_exact_links, keys), "a long, b long")


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents`` (doc_id, text).

    A document's set is its distinct shingles of five words (A-Z lower-cased),
    or all its words if there are fewer.  Sets with a Jaccard similarity of
    0.75 or more are linked; ``component_id`` is the least ``doc_id`` reachable.
    Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows are returned again; rows that share an id count as one
    document.  Other columns are ignored.

    Equal sets are joined first and represented by one row, so copies never
    meet as pairs and no group holds a member twice.  In each group, members are then compared with its
    least member.  Only groups that still hold several components go through a
    signature tree, in cells of similar size.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    late = spark.sparkContext.broadcast(frequent_shingles(documents))
    all_rows = stored(documents.mapInArrow(
        _sketches(late), "doc_id long, n long, set_id binary, bits binary, prefix array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "sketches")
    classes = stored(all_rows.groupBy("set_id").agg(
        F.min("doc_id").alias("least_id"), F.min_by("row", "doc_id").alias("rep"), F.count("*").alias("copies")), "equal-sets")
    others = all_rows.join(classes.where("copies > 1"), "set_id").where("row != rep").select("row")
    sketches = all_rows.where("n > 0").join(others, "row", "left_anti").withColumnRenamed("row", "rep")

    prefixes = sketches.select("rep", F.explode("prefix").alias("shingle"))
    groups = prefixes.groupBy("shingle").agg(
        F.count("*").alias("size"), F.min("rep").alias("low"), F.max("rep").alias("high"),
        F.bit_xor(F.xxhash64("rep")).alias("members")).where("low < high")
    # Shingles with the same members say the same; one of them is enough.
    groups = stored(groups.groupBy("size", "low", "high", "members").agg(F.min("shingle").alias("shingle")), "groups")
    wide = groups.where("size > 2")
    members = stored(prefixes.join(wide.select("shingle", "low"), "shingle"), "group-members")
    first = groups.where("size = 2").select(F.col("low").alias("a"), F.col("high").alias("b")).union(
        members.select("low", "rep"))
    near = stored(_alike(first, sketches), "near-pairs")
    found = connected_components(near)

    placed = members.join(found, members["rep"] == found["node"], "left").select(
        "shingle", "rep", F.coalesce("component", "rep").alias("component"))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    # A link needs sizes in the same or neighbouring classes, so each member visits its own and the next.
    step = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / SIMILARITY)) + 1e-9)
    rows = placed.join(mixed.select("shingle"), "shingle").join(sketches.select("rep", "n"), "rep")
    rows = stored(rows.select("shingle", "rep", "component", step.alias("own"),
                              F.explode(F.array(step, step + 1)).alias("size_class")), "tree-members")
    # Only cells with a member of their own class and with several components can hold a new link.
    splits = (rows.groupBy("shingle", "size_class").agg(
        F.count("*").alias("k"), F.max("own").alias("own"), F.min("component").alias("x"), F.max("component").alias("y"))
        .where("own = size_class AND x < y").select("shingle", "size_class", F.ceil(F.col("k") / CELL_ROWS).alias("splits")))
    mine = F.pmod(F.xxhash64("rep"), F.col("splits"))
    cells = (rows.drop("own").join(splits, ["shingle", "size_class"]).withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)))
             .withColumns({"i": F.least("mine", "other"), "j": F.greatest("mine", "other")}))
    # Bitmaps are wide: they join last and move once.
    cells = cells.select(*CELL, "rep", "component").join(sketches.select("rep", "n", "bits"), "rep")
    more = cells.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(_by_cell(_candidates, CELL), "a long, b long")
    links = _verified(connected_components(near.union(more)), sketches, documents)
    # Rows that share an id but not their text tie their sets together.
    text_key = F.xxhash64("set_id")
    shared_ids = (all_rows.groupBy("doc_id").agg(F.min(text_key).alias("x"), F.max(text_key).alias("y"))
                  .where("x < y").select("doc_id"))
    ties = (all_rows.select("doc_id", "set_id").join(shared_ids, "doc_id", "left_semi")
            .join(classes, "set_id").select(F.col("doc_id").alias("a"), F.col("least_id").alias("b")))
    found = connected_components(links.union(ties))

    return (all_rows.select("doc_id", "n", "set_id").join(classes.select("set_id", "least_id"), "set_id")
            .join(found, F.col("least_id") == F.col("node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "least_id").alias("component_id")))

"""Draw documents that resemble a target text collection, by importance weights over hashed words.

Each word falls into one of 10,000 buckets.  A bucket's gain says how much more
frequent it is in the target than in the documents; a document's weight is the
mean gain of its words.  Sums of gains are taken on bit planes: plane j of a
document holds bit j of all its bucket counts, gains have planes of their own,
and the set bits that two planes share count by a power of two.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.decontamination import words_of
from airlens.llm.text import stored

BUCKETS = 10_000
# Documents whose planes are held at once, and distinct words whose buckets a task remembers.
DOCS_AT_ONCE = 256
KNOWN_WORDS = 1_000_000

_LANES = -(-BUCKETS // 64)


class _Buckets(dict):
    """The bucket of each word: its unsigned CRC-32 modulo ``BUCKETS``."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = zlib.crc32(word) % BUCKETS
        return found


def _bucket_lists(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches, with the buckets of each text's words."""
    known = _Buckets()
    for batch in batches:
        for at in range(0, batch.num_rows, DOCS_AT_ONCE):
            rows = batch.slice(at, DOCS_AT_ONCE)
            words = (words_of(text) for text in rows.column(column).to_pylist())
            yield rows, [np.fromiter(map(known.__getitem__, w), np.int64, len(w)) for w in words]


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for _, found in _bucket_lists(batches, "text"):
        total += np.bincount(np.concatenate(found), minlength=BUCKETS)
    (used,) = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often the words of all ``texts`` (text) fall into each bucket; each task sums up its own first."""
    rows = texts.select("text").mapInArrow(_partial_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed frequency ratio, rounded down."""
    ours, theirs = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((float(t) + 1) * ours / ((float(s) + 1) * theirs)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Plane j holds bit j of each number in the last axis, 64 to a lane (numbers are not negative)."""
    (cells,) = np.nonzero(numbers.ravel())
    held = numbers.ravel()[cells]
    row, bucket = np.divmod(cells, BUCKETS)
    places = row * (_LANES * 64) + bucket
    planes = []
    for j in range(max(int(held.max(initial=0)).bit_length(), 1)):
        bits = np.zeros((*numbers.shape[:-1], _LANES * 64), bool)
        bits.reshape(-1)[places[held >> j & 1 == 1]] = True
        planes.append(np.packbits(bits, axis=-1, bitorder="little"))
    return np.stack(planes).view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Planes of the gains with the signed power of two that each of their bits stands for."""
    return [(sign << j, plane) for sign, part in ((1, gains.clip(min=0)), (-1, (-gains).clip(min=0)))
            for j, plane in enumerate(bit_planes(part))]


def gain_sums(counts: np.ndarray, gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The exact sum of count times gain over the buckets of each row of ``counts``."""
    total = np.zeros(len(counts), np.int64)
    for j, plane in enumerate(bit_planes(counts)):
        (rows,) = np.nonzero(plane.any(axis=1))  # high counts are rare
        held = plane[rows]
        for power, gain in gains:
            total[rows] += (power << j) * np.bitwise_count(held & gain).sum(axis=1, dtype=np.int64)
    return total


def importance_weights(documents: DataFrame, target: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_features`` (words) and ``weight`` (mean gain of the words, rounded down) to ``documents``.

    ``target`` holds the texts (text) to resemble.  Null, empty and wordless
    texts have no features and weight 0; repeated rows get equal weights; an
    empty target or table is allowed.  Columns named ``n_features`` or
    ``weight`` are replaced, all others pass unchanged.

    Only bucket totals, 10,000 numbers whatever the input, reach the driver.
    """
    gains = gain_planes(bucket_gains(bucket_counts(documents.select(F.col(text).alias("text"))), bucket_counts(target)))
    planes = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _bucket_lists(batches, text):
            sizes = np.array([len(f) for f in found], np.int64)
            cells = np.concatenate(found) + np.repeat(np.arange(len(found)) * BUCKETS, sizes)
            counts = np.bincount(cells, minlength=len(found) * BUCKETS).reshape(-1, BUCKETS)
            weights = gain_sums(counts, planes.value) // sizes.clip(min=1)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(sizes), pa.array(weights)],
                                             [*kept, "n_features", "weight"])

    documents = documents.drop("n_features", "weight")
    kept = documents.columns
    schema = documents.select("*", F.lit(0).cast("long").alias("n_features"), F.lit(0).cast("long").alias("weight")).schema
    return documents.mapInArrow(weigh, schema)


def seeded_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that only ``seed`` and ``doc_id`` decide, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_by_importance(weighted: DataFrame, percent: int = 10, least_features: int = 20, seed: int = 2024,
                       doc_id: str = "doc_id") -> DataFrame:
    """Add ``score`` and ``rank`` to rows with ``n_features`` and ``weight``: a draw without replacement.

    Adding Gumbel noise to the weights and taking the highest scores draws
    documents in proportion to their importance.  Rows with fewer than
    ``least_features`` words never take part.  Of the others, ``percent`` in a
    hundred (rounded down) are drawn and ranked from 1; ties go to the smaller
    ``doc_id``.  The rank of all other rows is null.  Repeated rows have equal
    scores and take ranks one after the other.  Columns named ``score`` or
    ``rank`` are replaced.

    Scores are whole numbers, so a histogram tells where the draw ends and how
    many rows stand before each score; only rows of one score are sorted together.
    """
    scored = stored(weighted.drop("score", "rank").withColumn(
        "score", F.col("weight") + seeded_noise(F.col(doc_id), seed)), "scores")
    levels = scored.where(F.col("n_features") >= least_features).groupBy("score").agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.orderBy(F.desc("score")))  # one row per score
    drawn = F.floor(F.sum("_n").over(Window.partitionBy()) * percent / 100)
    levels = stored(levels.select("score", (upto - F.col("_n")).alias("_before"), drawn.alias("_drawn"))
                    .where("_before < _drawn"), "drawn-scores")
    least = levels.agg(F.min("score")).first()[0]
    nothing = F.lit(None).cast("long")
    if least is None:
        return scored.withColumn("rank", nothing)
    in_reach = (F.col("n_features") >= least_features) & (F.col("score") >= least)
    place = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy(doc_id))
    ranked = (scored.where(in_reach).join(levels, "score").withColumn("rank", place)
              .withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")).cast("long")))
    return scored.where(~in_reach).withColumn("rank", nothing).unionByName(ranked.drop("_before", "_drawn"))

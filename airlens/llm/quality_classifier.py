"""Score text quality by how well good and bad example texts help to compress it."""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of what training takes from the labelled rows.
MAX_EXAMPLES = 8_000
DICTIONARY_BYTES = 112_000
# Pieces of one example that go into a dictionary, spread over its text, and their characters.
PIECES = 4
PIECE_CHARS = 500
BLOCK_BYTES = 4_096
LEVEL = 3


def _dictionary(texts: list[str]) -> bytes:
    return b"\n".join(t.encode() for t in texts)[:DICTIONARY_BYTES] or b"\n" * 8


class CompressionModel:
    """Two dictionaries and a calibration of the compressed sizes they lead to."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.dictionaries = dictionaries
        self.mean, self.spread, self.weights = np.zeros(3), np.ones(3), np.zeros(4)
        self._open = None

    def __getstate__(self):
        return self.__dict__ | {"_open": None}

    def ratios(self, text: str) -> tuple[float, float, float]:
        """Difference of both compressed sizes as a share of their sum, and both per byte of text.

        The text is compressed in blocks, so that the dictionaries matter to
        the end of a long text.
        """
        if self._open is None:
            self._open = []
            for data in self.dictionaries:
                d = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                d.precompute_compress(level=LEVEL)
                self._open.append(zstandard.ZstdCompressor(
                    dict_data=d, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False))
        data = text.encode()
        bad, good = (sum(len(c.compress(data[i:i + BLOCK_BYTES])) for i in range(0, len(data), BLOCK_BYTES))
                     for c in self._open)
        return (bad - good) / (bad + good), bad / len(data), good / len(data)

    def calibrate(self, x: np.ndarray, labels: np.ndarray) -> None:
        """Fit a logistic curve to rows of ratios by Newton's method with a small ridge."""
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-9
        a = np.c_[(x - self.mean) / self.spread, np.ones(len(x))]
        w = np.zeros(4)
        for _ in range(40):
            p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
            slope = (a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(4)
            w += np.linalg.solve(slope, a.T @ (labels - p) - 1e-2 * w)
        self.weights = w

    def score(self, text: str | None) -> float:
        if not text:
            return 0.0
        x = (np.array(self.ratios(text)) - self.mean) / self.spread
        return float(1 / (1 + np.exp(-np.clip(x @ self.weights[:3] + self.weights[3], -30, 30))))


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def excerpt(text: Column) -> Column:
    """The text, or pieces of a long one from its start to its end."""
    room = F.length(text) - PIECE_CHARS
    pieces = [F.substr(text, F.floor(room * k / (PIECES - 1)).cast("int") + 1, F.lit(PIECE_CHARS)) for k in range(PIECES)]
    return F.when(F.length(text) <= PIECES * PIECE_CHARS, text).otherwise(F.concat_ws("\n", *pieces))


def train(documents: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit on at most ``MAX_EXAMPLES`` labelled rows, drawn by a hash of their id.

    Half of them are for the dictionaries, which take excerpts until they are
    full: about 56 long examples each, or more short ones.  The other half set
    the calibration with their whole texts, compressed where they are stored.
    Rows with a null label or an empty text and held-out rows are not used.
    Without examples every text scores one half.
    """
    spark = documents.sparkSession
    known = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .select("doc_id", "quality").dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    chosen = [tuple(r) for r in known.collect()]

    def examples(part: list[tuple]) -> DataFrame:
        return documents.where(F.length("text") > 0).join(F.broadcast(spark.createDataFrame(part, known.schema)), "doc_id")

    rows = examples(chosen[::2]).select("doc_id", excerpt(F.col("text")).alias("text"), "quality").collect()
    rows = sorted(rows, key=lambda r: (hash((r["doc_id"], 1)), r["text"]))
    model = CompressionModel(tuple(_dictionary([r["text"] for r in rows if r["quality"] == q]) for q in (0, 1)))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def ratios(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(shared.value.ratios(t)))

    if rest := examples(chosen[1::2]).select("doc_id", ratios("text").alias("x"), "quality").collect():
        rest.sort(key=lambda r: (r["doc_id"], r["x"]))
        model.calibrate(np.array([r["x"] for r in rest]), np.array([float(r["quality"] == 1) for r in rest]))
    return model


def score_quality(documents: DataFrame, model: CompressionModel, text: str = "text",
                  result: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to each document; higher means better text.

    Only the text counts.  Null and empty texts score 0, equal texts score
    alike, and an existing column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype("float64")

    return documents.withColumn(result, score(F.col(text)))

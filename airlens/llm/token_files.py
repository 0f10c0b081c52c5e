"""Token files of directly addressable codes: any token is read without decoding a block.

A segment stores the token ids of consecutive documents.  Ids are split into
8-bit chunks.  Level 0 holds the lowest chunk of every id, and a bitmap says
which ids go on at the next level; level 1 holds the next chunk of those, and
so on.  A directory counts the set bits before every 512th bit, so the place
of an id's next chunk is one lookup and one popcount away.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAGIC = b"DAC1"
SEGMENT_TOKENS = 1_000_000
# Pieces of text whose ids a task remembers.
CACHE_PIECES = 1_200_000
TEXTS_AT_ONCE = 128
_STRIDE = 512
_SPACES = re.compile(r"\s\s")
# A stop or comma before white space that does not follow a letter or digit.
_MARKS = re.compile(r"[.,]\s(?<![^\W_]..)", re.S)

SEGMENT = "part int, seq int, n_tokens long, doc_ids array<long>, lengths array<long>, payload binary"


def pack(ids: np.ndarray) -> bytes:
    """The ids as one segment's bytes."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (_STRIDE // 8)))
        counts = np.bitwise_count(bits.reshape(-1, _STRIDE // 8)).sum(axis=1, dtype=np.uint32)
        ranks = np.concatenate(([0], np.cumsum(counts)[:-1])).astype("<u4") if len(counts) else counts.astype("<u4")
        levels.append((len(rest), (rest & 255).astype(np.uint8), bits, ranks))
        if not more.any():
            break
        rest = rest[more] >> 8
    head = MAGIC + struct.pack("<I", len(levels)) + b"".join(struct.pack("<Q", n) for n, *_ in levels)
    return head + b"".join(x.tobytes() for _, *arrays in levels for x in arrays)


class Segment:
    """Random access to the ids of one packed segment."""

    def __init__(self, payload: bytes):
        if payload[:4] != MAGIC:
            raise ValueError("not a token segment")
        (n,) = struct.unpack_from("<I", payload, 4)
        sizes = struct.unpack_from(f"<{n}Q", payload, 8)
        self.levels, at = [], 8 + 8 * n
        for size in sizes:
            blocks = -(-size // _STRIDE)
            arrays = []
            for kind, count in (("u1", size), ("u1", blocks * _STRIDE // 8), ("<u4", blocks)):
                arrays.append(np.frombuffer(payload, kind, count, at))
                at += arrays[-1].nbytes
            self.levels.append(arrays)

    def take(self, places: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        out = np.zeros(len(places), np.uint32)
        rows, places = np.arange(len(places)), np.asarray(places, np.int64)
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            out[rows] |= chunks[places].astype(np.uint32) << np.uint32(8 * depth)
            on = (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
            rows, places = rows[on], places[on]
            if not len(rows):
                break
            places = self._rank(bits, ranks, places)
        return out

    def slice(self, start: int, end: int) -> np.ndarray:
        """The ids of a range, found through the directory once per level."""
        out = np.zeros(end - start, np.uint32)
        rows = np.arange(end - start)
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            out[rows] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * depth)
            low = start & ~7
            on = np.unpackbits(bits[low >> 3:(end + 7) >> 3], bitorder="little")[start - low:end - low].view(bool)
            rows = rows[on]
            if not len(rows):
                break
            start = int(self._rank(bits, ranks, np.array([start]))[0])
            end = start + len(rows)
        return out

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        block = places // _STRIDE
        near = bits.reshape(-1, _STRIDE // 8)[block]
        within = places % _STRIDE
        byte = np.arange(_STRIDE // 8)
        full = (np.bitwise_count(near) * (byte < (within >> 3)[:, None])).sum(axis=1, dtype=np.int64)
        last = near[np.arange(len(places)), within >> 3] & ((1 << (within & 7)) - 1).astype(np.uint8)
        return ranks[block].astype(np.int64) + full + np.bitwise_count(last)


def pieces_of(text: str) -> list[str]:
    """Cut a text only where the tokenizer always starts a new token.

    It never joins a space-led word with what stands before it, a line break
    with what stands around it, or a lone stop or comma with the word it
    follows.  A text with white space in a row is left whole.
    """
    if _SPACES.search(text) or "\0" in text:
        return [text]
    cut = text.replace(" ", "\0 ").replace("\n", "\0\n\0")
    if not _MARKS.search(text):
        cut = cut.replace(",\0", "\0,\0").replace(".\0", "\0.\0")
    return cut.split("\0")


class PieceEncoder:
    """Token ids of whole texts, with the ids of frequent pieces remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self._ids("\n")
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces, encoded together as lines of one text."""
        lines = [p for p in pieces if p.strip() and not p[-1].isspace() and p.lstrip(" ")[0] == p.lstrip()[0]]
        ids = self._ids("\n".join(lines))
        breaks = np.flatnonzero(ids == self.line_break).tolist()
        if len(self.line_break) == 1 and len(breaks) == len(lines) - 1:
            packed = ids.tobytes()
            self.known.update(zip(lines, (packed[4 * a:4 * b] for a, b in zip(
                [0, *(x + 1 for x in breaks)], [*breaks, len(ids)]))))
        for piece in pieces.difference(self.known):
            self.known[piece] = self._ids(piece).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit little-endian numbers, the same as the tokenizer gives for the whole text."""
        whole = {k: self._ids(t).tobytes() for k, t in enumerate(texts) if any(m in t for m in self.marks)}
        cut = [[] if k in whole else pieces_of(t) for k, t in enumerate(texts)]
        for k, pieces in enumerate(cut):
            if len(pieces) == 1:
                whole[k] = self._ids(pieces.pop()).tobytes()
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        if new := set().union(*cut).difference(self.known):
            self._learn(new)
        return [whole[k] if k in whole else b"".join(map(self.known.__getitem__, pieces)) for k, pieces in enumerate(cut)]


@cache
def _encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker, so that its memory serves later tasks."""
    return PieceEncoder(path)


def _segments(tokenizer_path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seq = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        ids, docs, lengths, held = [], [], [], 0

        def segment():
            packed = np.frombuffer(b"".join(ids), "<u4")
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([seq], pa.int32()), pa.array([len(packed)], pa.int64()),
                pa.array([docs], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                pa.array([pack(packed)], pa.binary())], ["part", "seq", "n_tokens", "doc_ids", "lengths", "payload"])

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                docs += some.column(0).to_pylist()
                ids += [x + end for x in encoder.encode([t or "" for t in some.column(1).to_pylist()])]
                lengths += [len(x) // 4 for x in ids[len(lengths):]]
                held += sum(lengths[-some.num_rows:])
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    ids, docs, lengths, held, seq = [], [], [], 0, seq + 1
        if docs:
            yield segment()
    return write


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Tokenize every whole text and write the ids in ascending ``doc_id`` order.

    Null and empty texts hold the end id alone; repeated rows are written
    again; an empty table gives an empty folder.  Other columns are ignored.
    Documents are split over tasks by ranges of ``doc_id``; a file's segments
    carry the range's number (``part``) and their place in it (``seq``).
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_segments(tokenizer_path, end_id), SEGMENT).write.parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, seq, docs, lengths = (batch.column(i)[row].as_py() for i in range(4))
            segment = Segment(batch.column(4)[row].as_py())
            ends = np.cumsum(lengths)
            ids = segment.slice(0, sum(lengths)).astype("<u4", copy=False)  # one look-up per level for all documents
            sums = [zlib.crc32(ids[e - n:e]) for n, e in zip(lengths, ends.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * len(docs), pa.int32()), pa.array([seq] * len(docs), pa.int32()),
                pa.array(docs, pa.int64()), pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                pa.array(sums, pa.int64())], ["part", "seq", "doc_id", "offset", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: its first token's place among all, its token count and their checksum."""
    files = spark.read.schema(SEGMENT).parquet(folder)
    # Sizes of whole parts first: one row per file range, then one per segment of a range.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    upto = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("seq"))
    segments = files.select("part", "seq", (upto - F.col("n_tokens")).alias("before_seq")).join(parts, "part")
    read = files.select("part", "seq", "doc_ids", "lengths", "payload").mapInArrow(
        _documents, "part int, seq int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return read.join(segments, ["part", "seq"]).select(
        "doc_id", (F.col("before_part") + F.col("before_seq") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")

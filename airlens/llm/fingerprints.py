"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases of a few characters, their names into phrases of a
few names, and so on until one name is left for the whole text.  Where a cut
falls is decided by deterministic coin tossing, which looks at a few neighbours
only.  So a passage that two texts share is cut alike in both, wherever it
stands, and all names but those near its ends are the same.

A fingerprint is the name of the whole text and a sketch of the names of its
phrases; sketches of two texts agree in as many places as the texts share names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

# Levels of phrases left out of the sketch: the lowest holds about three characters and is shared by any two texts.
SHORT_LEVELS = 1
# Places of a sketch; each holds one byte.
PLACES = 128
# Bytes of text parsed at once.
BATCH_BYTES = 1 << 20

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    return x ^ (x >> np.uint64(29))


def _toss(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which each name differs from the one before it, plus that bit.

    Neighbours that differ get labels that differ.  A text's ``first`` name has
    none before it and counts as differing in bit 0.
    """
    apart = names.copy()
    apart[1:] ^= names[:-1]
    apart[first] = 1
    low = apart & -apart
    place = np.bitwise_count(low - names.dtype.type(1))
    return place * np.uint8(2) + ((names & low) != 0)


def _again(width: int) -> np.ndarray:
    """``_toss`` for all pairs of small labels, as a table of (one before, own)."""
    own = np.tile(np.arange(width, dtype=np.uint8), width)
    pairs = np.stack((np.repeat(np.arange(width, dtype=np.uint8), width), own), axis=1).ravel()
    return _toss(pairs, np.zeros(0, int))[1::2].copy()


# Labels below 128 become labels below 14, then below 8, then below 6.
_TABLES = [(width, _again(width)) for width in (128, 16, 8)]


def cut(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases start among ``names``, in which no neighbours within a text are equal.

    A phrase starts with each text and at each label that is higher than both
    neighbours, but never at a text's second name: phrases hold 2 to 11 names,
    and only a text's last may hold a single one.
    """
    label = _toss(names, first)
    alone = label[first] & 1
    for width, table in _TABLES:
        pair = label.astype(np.uint16)
        pair[1:] += label[:-1] * np.uint16(width)
        label = table[pair.clip(max=len(table) - 1)]
        label[first] = alone
    top = np.append(label[:-1] > label[1:], True)
    top[first[1:] - 1] = True  # nothing follows a text's last name
    top[1:] &= label[1:] > label[:-1]
    second = first + 1
    top[second[second < len(top)]] = False
    top[first] = True
    return np.flatnonzero(top)


def parse(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Level by level, the names of all phrases and the place of each text's first one; texts are not empty.

    Equal neighbours are drawn together first, so runs of one character are
    named by their length.  A text that has come down to one name keeps it.
    """
    names = np.frombuffer(b"".join(texts), np.uint8)
    first = np.cumsum([0, *map(len, texts[:-1])])
    while True:
        (single,) = np.nonzero(np.diff(first, append=len(names)) == 1)
        done = names[first[single]]
        new = np.ones(len(names), bool)
        new[1:] = names[1:] != names[:-1]
        new[first] = True
        starts = np.flatnonzero(new)
        runs = np.diff(starts, append=len(names)).astype(np.uint64)
        names, first = names[starts], np.searchsorted(starts, first)
        heads = cut(names, first)
        sizes = np.diff(heads, append=len(names))
        parts = _mix(names.astype(np.uint64) * _ODD[0] + runs)
        made, left = parts[heads], np.arange(len(heads))
        for k in range(1, int(sizes.max())):
            left = left[sizes[left] > k]
            made[left] = _mix(made[left] * _ODD[2] + parts[heads[left] + k])
        names, first = made, np.searchsorted(heads, first)
        names[first[single]] = done
        yield names, first
        if len(names) == len(texts):
            return


def sketch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The name of each whole text, and for each place the byte of the least name that falls there (0: none)."""
    least = np.full(len(texts) * PLACES, np.iinfo(np.uint64).max)
    for level, (names, first) in enumerate(parse(texts), 1):
        if level > SHORT_LEVELS:
            owner = np.repeat(np.arange(len(texts)), np.diff(first, append=len(names)))
            spread = _mix(names * _ODD[1])
            np.minimum.at(least, owner * PLACES + (spread % np.uint64(PLACES)).astype(np.int64), spread)
    values = np.where(least == np.iinfo(np.uint64).max, 0, (least >> np.uint64(7)) % np.uint64(255) + np.uint64(1))
    return names, values.astype(np.uint8).reshape(-1, PLACES)


def likeness_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of used places in which two sketches agree."""
    used = ((a > 0) | (b > 0)).sum(axis=-1)
    return ((a == b) & (a > 0)).sum(axis=-1) / used.clip(min=1)


def _groups(texts: Iterable[str]) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in runs of about ``BATCH_BYTES``; a longer text stands alone."""
    group, size = [], 0
    for text in map(str.encode, texts):
        if group and size + len(text) > BATCH_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of each whole text, as hexadecimal digits: 16 name it, two stand for each place of its sketch.

    Equal texts have equal fingerprints.  Null and empty texts have one of
    zeros only.
    """
    out = pd.Series("0" * (16 + 2 * PLACES), text.index, dtype=object)
    filled = text.fillna("") != ""
    out[filled] = [f"{name:016x}{places.tobytes().hex()}"
                   for group in _groups(text[filled]) for name, places in zip(*sketch(group))]
    return out


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How much two texts have in common by their fingerprints: the share of used places that agree.

    It estimates the share of common phrases among all phrases of both texts.
    Equal fingerprints give 1; a null one gives 0.
    """
    nothing = "0" * (16 + 2 * PLACES)
    left, right = (np.frombuffer(bytes.fromhex("".join(x or nothing for x in side)), np.uint8)
                   .reshape(len(side), -1)[:, 8:] for side in (a, b))
    return pd.Series(np.where((a == b) & a.notna(), 1.0, likeness_of(left, right)))

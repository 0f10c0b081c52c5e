"""Collocations, importance sampling and fingerprints against plain versions on small made-up rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from airlens.llm import collocations, fingerprints, resampling
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, n long, score string, words string, weight string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with nulls, blanks, odd marks, repeated words, copies and one very long text."""
    rng = random.Random(8)
    words = ["the", "of", "Sea", "wind", "é", "stone,", "river", "old", "***", "night.", "a\t", "Road\nthe", "\x1cx", "0"]
    texts = [" ".join(rng.choices(words, range(14, 0, -1), k=rng.randint(1, 90))) for _ in range(120)]
    texts += [None, "", " \n\t", "one", texts[0], texts[0], "x " * 300, "a.b,c;d a:b", " ".join(rng.choices(words, k=40_000))]
    return [(i, t, rng.choice(["en", "fr", None]), None, "s", None, "w") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("least, top", [(30, 2000), (3, 25)])
def test_collocations(rows, documents, nothing, least, top):
    found = sorted(tuple(r) for r in collocations.mine_collocations(documents, least, top).collect())
    assert found == plain.collocations([(r[2], r[1]) for r in rows], least, top)
    assert len(found) > 50
    assert collocations.mine_collocations(nothing, least, top).count() == 0


def test_phrases_in_small_chunks(rows):
    def counted(texts, length):
        every = np.full(collocations.TABLE_BITS // 8, 255, np.uint8)
        langs, phrases, counts = collocations.count_phrases(collocations.number_words(texts), length, [every] * 3)
        return Counter(dict(zip(zip(langs.to_pylist(), phrases.to_pylist()), counts.tolist())))
    texts = [(r[2] or "und", r[1] or "") for r in rows]
    by_lang = {lang: [t for x, t in texts if x == lang] for lang in ("en", "fr", "und")}
    for length in range(1, 5):
        assert counted(by_lang, length) == sum((counted({lang: [t]}, length) for lang, t in texts), Counter())


def test_pairs_are_counted_alike_in_dense_and_sparse_tiles(monkeypatch):
    rng = np.random.default_rng(4)
    left, right = rng.zipf(1.3, 20_000) % 3000, rng.zipf(1.3, 20_000) % 3000
    expected = [x.tolist() for x in np.unique(left << 32 | right, return_counts=True)]
    for tile in (2, 16, 512, 4096):
        monkeypatch.setattr(collocations, "TILE", tile)
        assert [x.tolist() for x in collocations.count_pairs(left, right)] == expected


def test_importance_sampling(spark, rows, documents, nothing):
    target = [rows[3][1], None, "the river", rows[-1][1]]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = resampling.draw_by_importance(resampling.importance_weights(documents, table), percent=30)
    assert drawn.where("words IS NULL AND lang <=> lang").count() == len(rows)
    found = sorted(tuple(r) for r in drawn.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert found == plain.importance([r[:2] for r in rows], target, percent=30)
    for docs, goal in ((nothing, table), (documents, nothing)):
        weighted = resampling.importance_weights(docs, goal)
        assert resampling.draw_by_importance(weighted).count() == docs.count()


def test_repeated_rows_take_ranks_one_after_the_other(documents, nothing):
    doubled = documents.where("doc_id < 60").union(documents.where("doc_id < 60"))
    drawn = resampling.draw_by_importance(resampling.importance_weights(doubled, nothing), percent=100, least_features=0)
    assert sorted(r["rank"] for r in drawn.collect()) == list(range(1, 121))


def test_bit_planes_sum_exactly():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 3, (5, resampling.BUCKETS)) * rng.integers(0, 70_000, (5, resampling.BUCKETS))
    gains = rng.integers(-9_000, 9_000, resampling.BUCKETS)
    assert (resampling.gain_sums(counts, resampling.gain_planes(gains)) == counts @ gains).all()


def test_fingerprints(spark):
    rng = random.Random(4)
    prose = ["".join(rng.choices("abcdefgh é", k=n)) for n in (3000, 3000, 40_000, 17, 2)]
    texts = [*prose, None, "", "a", "b", "a" * 5000, "a" * 5001, prose[0],
             prose[1][:1500] + prose[0][700:2200], "xyz" + prose[0]]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = rows.select("doc_id", fingerprints.fingerprint("text").alias("print")).repartition(3)
    prints = {r["doc_id"]: r["print"] for r in found.collect()}
    assert len(set(prints.values())) == len(set(t or "" for t in texts))
    assert prints[0] == prints[11] and prints[5] == prints[6]
    pairs = list(itertools.product(prints, prints))
    shares = fingerprints.likeness.func(*(pd.Series([prints[p[k]] for p in pairs]) for k in (0, 1)))
    like = dict(zip(pairs, shares))
    assert like[0, 11] == like[5, 6] == like[3, 3] == 1
    assert like[0, 13] > 0.85 > 0.5 > like[0, 12] > 0.2 and like[1, 12] > 0.2
    assert max(like[0, 1], like[0, 2], like[0, 5], like[7, 8]) < 0.1


def test_shared_passages_are_cut_alike():
    rng = random.Random(6)
    passage = bytes(rng.choices(range(97, 123), k=2000))
    texts = [bytes(rng.choices(range(97, 123), k=n)) + passage + b"#" * n for n in (0, 1, 333, 50)]
    levels = [[set(names.tolist()) for names, _ in fingerprints.parse([t])] for t in texts]
    for other in levels[1:]:
        for level, size in ((0, 0.95), (1, 0.9), (2, 0.8)):
            assert len(levels[0][level] & other[level]) > size * len(levels[0][level])
    together = list(fingerprints.parse(texts))[-1][0].tolist()
    assert together == [list(fingerprints.parse([t]))[-1][0][0] for t in texts]

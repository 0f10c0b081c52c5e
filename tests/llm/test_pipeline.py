"""The stages of the corpus pipeline on the small tables, with rows stored twice and clashing column names."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from airlens.llm.queries import N_SHARDS, table
from tests.llm import plain


def test_stages_keep_what_they_should(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    docs = docs.union(docs.where("doc_id < 40")).withColumns({"target": F.lit("x"), "copies": F.lit(1), "shard_of": F.lit(None)})
    seen = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), name.replace(" ", "-"))
        seen.append(docs.collect())
        assert docs.columns[:8] == seen[0][0].__fields__ and docs.where("target = 'x' AND copies = 1").count() == len(seen[-1])
    given, good, single, clean, mixed, dealt = seen
    assert 0 < len(good) < len(given)
    groups = plain.components([(r["doc_id"], r["text"]) for r in good])
    assert sorted(r["doc_id"] for r in single) == sorted({c for _, c in groups.values()})
    items = [(r["item_id"], r["text"]) for r in table(spark, small_dir, "benchmark").collect()]
    hits = {r["doc_id"]: plain.contamination(r["text"], items) for r in single}
    assert sorted(r["doc_id"] for r in clean) == sorted(d for d, (n, hit, _) in hits.items() if not hit or 20 * hit < n)
    copies = Counter(r["doc_id"] for r in mixed)
    assert set(copies) <= {r["doc_id"] for r in clean} and max(copies.values()) <= 3
    assert Counter(r["doc_id"] for r in dealt) == copies
    sizes = Counter(r["shard"] for r in dealt)
    assert sorted((r["shard"], r["slot"]) for r in dealt) == [(s, k) for s in range(N_SHARDS) for k in range(sizes[s])]
    assert max(sizes.values()) - min(sizes.values()) <= 1

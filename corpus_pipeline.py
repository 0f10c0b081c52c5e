"""Turn raw documents into training shards, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read
again, so a lost run goes on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.joins import broadcast_if_small
from airlens.llm import decontamination, mixing, near_duplicates, quality_classifier, sharding
from airlens.llm.queries import N_SHARDS, table
from airlens.llm.text import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.train(docs, table(spark, sf_dir, "labels"))
    return quality_classifier.score_quality(docs, model, result="_score").where("_score >= 0.5").drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id; of rows that share that id, one."""
    groups = stored(near_duplicates.near_duplicate_components(docs), "near-duplicates")
    others = broadcast_if_small(stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "duplicates"))
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    twice = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not twice.head(1):
        return kept
    return kept.join(twice, "doc_id", "left_anti").union(
        kept.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by the benchmark."""
    found = decontamination.find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"), result="_overlap")
    return found.where(~decontamination.is_contaminated("_overlap")).drop("_overlap")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources match their weights."""
    mixed = mixing.mix_sources(docs, mixing.cycling_weights(docs), mixing.word_count(F.col("text")), result="_mix")
    copies = F.explode(F.sequence(F.lit(1), F.col("_mix.copies")))
    return mixed.where("_mix.copies > 0").withColumn("_copy", copies).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard and slot in which they are trained on."""
    return sharding.interleave_shards(docs, N_SHARDS)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixture", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""The text operators applied to the stored tables: each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import (collocations, decontamination, host_quality, licenses, mixing, near_duplicates, page_text,
                         quality_classifier, resampling, sharding, token_files)
from airlens.session import work_folder

N_SHARDS = 8


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document and whether it and its source pass the quality rules."""
    return host_quality.apply_quality_rules(table(spark, tables_dir, "documents"))


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave_shards(rows, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return near_duplicates.near_duplicate_components(table(spark, tables_dir, "documents"))


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence statements of each document and how surely they are there."""
    found = licenses.scan_licences(table(spark, tables_dir, "documents").select("doc_id", "text"))
    places = F.transform("licences.base", lambda x: x["at"])
    base = F.transform("licences.base", lambda x: x["label"])
    own = F.transform("licences.matches", lambda x: x["label"])
    best = F.array_max(F.transform("licences.matches", lambda x: x["coverage"]))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "licences.n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, own)).alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = page_text.extract_text(table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents into files, and list where each document stands in them."""
    folder = work_folder(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(table(spark, tables_dir, "documents"), folder, path)
    return token_files.read_token_index(spark, folder)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, learnt from the labelled ones that are not held out."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(documents, table(spark, tables_dir, "labels"))
    scored = quality_classifier.score_quality(documents, model)
    return scored.select(
        "doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixture_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mixture of sources takes."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(documents, mixing.cycling_weights(documents), mixing.word_count(F.col("text")))
    taken = F.col("mixture.copies") * F.col("mixture.size")
    return mixed.select("doc_id", "mixture.size", "mixture.source_size", "mixture.target", taken.alias("taken"))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles the benchmark, and the tenth of all documents drawn by that."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    weighted = resampling.importance_weights(documents, table(spark, tables_dir, "benchmark"))
    return resampling.draw_by_importance(weighted.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart."""
    return collocations.mine_collocations(table(spark, tables_dir, "documents").select("lang", "text"))

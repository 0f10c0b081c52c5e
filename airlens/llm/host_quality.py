"""Quality rules for documents and for the hosts they come from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.text import SPACED_WORD, source_key, stored

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A host is rejected when more than this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.5
# Documents from which on a host tells more than half of what a very large one does about how hosts differ.
TELLING_SIZE = 20


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur twice or more in the text."""
    def windows(codes):
        return F.transform(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - WINDOW + 1, F.lit(0))),
                           lambda x, i: F.xxhash64(x, *[F.get(codes, i + k) for k in range(1, WINDOW)]))

    def covered(places):
        return F.aggregate(
            places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")),
            lambda acc, at: F.struct((acc["n"] + at + WINDOW - F.greatest(at, acc["until"])).alias("n"),
                                     (at + WINDOW).alias("until")),
            lambda acc: acc["n"])

    def repeats(keys):
        sorted_keys = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        twice = _bind(sorted_keys, lambda s: F.filter(s, lambda x, i: F.coalesce(
            x["k"] == F.get(s, i - 1)["k"], F.lit(False)) | F.coalesce(x["k"] == F.get(s, i + 1)["k"], F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(covered(places))

    codes = F.transform(words, lambda w: F.xxhash64(w))
    return _bind(codes, lambda c: _bind(windows(c), repeats))


def measure(documents: DataFrame, text: str = "text", result: str = "measures") -> DataFrame:
    """Add a struct of text measures and the base verdict to each document.

    Null texts count as empty: no words, so the document fails.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(SPACED_WORD))
    words = _bind(F.regexp_extract_all(body, F.lit(SPACED_WORD), F.lit(0)),
                  lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    numbers = documents.withColumns({
        "_words": words, "_lines": _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))})
    n, repeated = F.col("_words.n").cast("long"), F.col("_words.repeated").cast("long")
    return numbers.withColumn(result, F.struct(
        n.alias("n_words"),
        F.length(F.regexp_replace(body, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.col("_lines").cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        ((n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)).alias("base_failed"),
    )).drop("_words", "_lines")


def host_rates(failures: DataFrame) -> DataFrame:
    """Per host (``key``) its documents, failures and failure rate shrunk towards all hosts.

    ``failures`` holds ``key`` and ``failed``.  The beta prior is fitted to
    the hosts' raw rates by their mean and variance, less the variance that
    chance alone gives hosts of their sizes.  A host counts for the variance
    by how much its size tells (``n - 1`` over ``n + TELLING_SIZE``), against
    one more host that shows no difference.  So a host with few documents
    stays near the usual rate and one with many keeps its own.
    """
    hosts = failures.groupBy("key").agg(F.count("*").alias("n"), F.count_if("failed").alias("n_failed"))
    n, rate = F.col("n"), F.col("n_failed") / F.col("n")
    mean = min(max(hosts.agg(F.avg(rate)).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    weight = (n - 1) / (n + TELLING_SIZE)
    excess = (rate - mean) * (rate - mean) / (mean * (1 - mean)) - 1 / n
    differing, telling = hosts.agg(F.sum(weight * excess), F.sum(weight * (1 - 1 / n))).first()
    # The share of the greatest possible variance by which hosts truly differ is 1 / (strength + 1).
    share = max((differing or 0.0) / ((telling or 0.0) + 1), 1e-6)
    strength = max(1 / share - 1, 1.0)
    return hosts.withColumn("rate", (F.col("n_failed") + mean * strength) / (F.col("n") + strength))


def apply_quality_rules(documents: DataFrame, host: str = "source", text: str = "text",
                        doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, measures..., host_failure_rate, kept) for each document.

    A document is kept when it passes the base rules and its host's shrunk
    failure rate is at most ``MAX_HOST_FAILURES``.  Documents without a host
    form one host; repeated rows count each; an empty table stays empty.
    """
    measured = measure(documents.select(F.col(doc_id), F.col(host).alias("_host"), F.col(text).alias("_text")), "_text")
    rows = stored(measured.select(doc_id, source_key(F.col("_host")).alias("key"), "measures.*"), "text-measures")
    rates = stored(host_rates(rows.select("key", F.col("base_failed").alias("failed"))), "host-rates")
    return rows.join(rates.select("key", F.col("rate").alias("host_failure_rate")), "key").drop("key").withColumn(
        "kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= MAX_HOST_FAILURES))

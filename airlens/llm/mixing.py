"""Mix sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.text import SPACED_WORD, source_key, stored

MAX_EPOCHS = 3
# Slices of the seeded order in which a source's share is located before it is cut exactly.
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (key, source_size, weight).

    All sizes together are shared by weight.  Sources above ``max_epochs``
    times their size are clamped there and the excess goes to the others by
    weight, until no source is above.  Each round is one small aggregate.
    """
    cap = F.lit(max_epochs) * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        over = cap < F.lit(level) * F.col("weight")
        row = sources.agg(
            F.count_if(over).alias("n"), F.sum(F.when(over, cap)).alias("used"),
            F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if row["n"] == clamped or not row["weight"]:
            break
        clamped, level = row["n"], (total - (row["used"] or 0)) / row["weight"]
    return sources.withColumn("target", F.least(cap.cast("double"), F.lit(float(level)) * F.col("weight")))


def mix_sources(documents: DataFrame, weights: DataFrame, size: Column, max_epochs: int = MAX_EPOCHS,
                seed: int = 7, source: str = "source", doc_id: str = "doc_id", result: str = "mixture") -> DataFrame:
    """Add a struct ``result`` of ``size``, ``source_size``, ``target`` and ``copies`` to each document.

    ``weights`` holds ``key`` (see ``source_key``) and ``weight`` per source;
    a source without a weight gets no copies.  Each document is repeated as
    many whole times as its source's target holds its size; the rest is taken
    from the documents that come first in an order seeded by ``doc_id``, cut
    where the source's total comes nearest to its target.  The same input and
    seed give the same copies.  Rows without a source form one source; null
    and empty texts have size 0; repeated rows share their place in the order
    and so their copies; an empty table stays empty.  A column named like
    ``result`` is replaced; all others pass unchanged.
    """
    # The upper 63 bits of the seeded hash order the documents of a source.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 1)
    sized = documents.withColumn("_sized", F.struct(
        source_key(F.col(source)).alias("mix_key"), size.alias("mix_size"), place.alias("mix_place")))
    rows = stored(sized.select("_sized.*"), "mix-sizes")
    totals = rows.groupBy(F.col("mix_key").alias("key")).agg(F.sum("mix_size").alias("source_size"))
    shares = stored(water_fill(stored(totals.join(weights, "key"), "mix-totals"), max_epochs), "mix-targets")

    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    shares = shares.withColumn("whole", whole).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))
    # Locate the slice in which the rest ends, then cut inside that slice.
    part = F.floor(F.col("mix_place") / F.lit(2**63 // SLICES))
    slices = rows.groupBy(F.col("mix_key").alias("key"), part.alias("part")).agg(F.sum("mix_size").alias("n"))
    before = Window.partitionBy("key").orderBy("part")
    ends = (slices.withColumn("upto", F.sum("n").over(before)).join(shares, "key")
            .where((F.col("rest") > F.col("upto") - F.col("n")) & (F.col("rest") <= F.col("upto")))
            .select("key", "part", (F.col("rest") - F.col("upto") + F.col("n")).alias("left")))
    inside = Window.partitionBy("key").orderBy("mix_place", "mix_size")
    cut = (rows.join(ends, (rows["mix_key"] == ends["key"]) & (part == ends["part"]))
           .withColumn("upto", F.sum("mix_size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
           .groupBy("key", "part").agg(
               F.max(F.when(F.col("upto") - F.col("mix_size") / 2 <= F.col("left"), F.col("mix_place"))).alias("last")))
    cut = cut.select("key", F.coalesce("last", F.col("part") * F.lit(2**63 // SLICES) - 1).alias("last"))
    plan = stored(shares.join(cut, "key", "left").select(F.col("key").alias("_key"), F.struct(
        "source_size", "target", "whole", F.coalesce("last", F.lit(-1)).alias("last")).alias("_plan")), "mix-plan")
    copies = F.col("_plan.whole") + (F.col("_sized.mix_place") <= F.col("_plan.last")).cast("int")
    return sized.join(plan, F.col("_sized.mix_key") == F.col("_key"), "left").withColumn(result, F.struct(
        F.col("_sized.mix_size").alias("size"), "_plan.source_size", "_plan.target",
        F.coalesce(copies, F.lit(0)).cast("int").alias("copies"))).drop("_sized", "_key", "_plan")


def cycling_weights(documents: DataFrame, cycle: int = 3, source: str = "source") -> DataFrame:
    """Weights 1 to ``cycle``, repeating over the sources in code point order, null last."""
    sources = documents.select(source).distinct()
    order = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))  # one row per source
    return sources.select(source_key(F.col(source)).alias("key"), ((order - 1) % cycle + 1).alias("weight"))

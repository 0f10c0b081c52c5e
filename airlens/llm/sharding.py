"""Deal documents into shards that all match the mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.text import source_key, stored

# Rows ranked in one window; more rows make more windows.
WINDOW_ROWS = 50_000


def interleave_shards(documents: DataFrame, n_shards: int = 8, seed: int = 11, source: str = "source",
                      doc_id: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Rows are shuffled by a seeded hash and ranked within their source.  Sorted
    by rank as a share of the source, any stretch of rows holds the sources in
    proportion; it is cut into shards whose row counts differ by one at most.
    Rows without a source form one source, repeated rows have places of their
    own in the shuffle, and an empty table stays empty.  Columns named
    ``shard`` or ``slot`` are replaced; all others pass unchanged.

    No source is ranked in one task: a source is split by hash range, each
    range ranked on its own and moved up by the sizes of those before it.  Only
    ids and sources take part in that; all other columns move once, when rows
    get their places.
    """
    documents = documents.drop("shard", "slot").withColumns({
        "_key": source_key(F.col(source)), "_id": source_key(F.col(doc_id))})
    total = documents.count()
    parts = total // WINDOW_ROWS + 1
    rows = documents.groupBy("_id", "_key").agg(F.count("*").alias("_n")).select(
        "_id", "_key", F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy"))
    keyed = rows.withColumn("_order", F.xxhash64(F.lit(seed), "_id", "_copy"))
    keyed = stored(keyed.withColumn("_part", F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * parts)), "shard-rows")
    sizes = keyed.groupBy("_key", "_part").agg(F.count("*").alias("_n"))
    by_source = Window.partitionBy("_key")
    starts = sizes.select(
        "_key", "_part", F.sum("_n").over(by_source).alias("_of"),
        (F.sum("_n").over(by_source.orderBy("_part")) - F.col("_n")).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_key", "_part").orderBy("_order", "_id", "_copy"))
    ranked = keyed.withColumn("_rank", rank).join(starts, ["_key", "_part"])
    # The middle of each rank's share of its source, as exact slice and remainder.
    share = (F.col("_start") + F.col("_rank") - 0.5) / F.col("_of")
    ranked = stored(ranked.withColumn("_share", share).withColumn("_slice", F.floor(F.col("_share") * parts))
                    .drop("_part", "_rank", "_start", "_of"), "shard-ranks")

    slices = ranked.groupBy("_slice").agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.orderBy("_slice"))  # one row per slice
    slices = slices.select("_slice", (upto - F.col("_n")).alias("_start"))
    at = F.row_number().over(Window.partitionBy("_slice").orderBy("_share", "_order", "_id", "_copy", "_key"))
    placed = ranked.withColumn("_at", at).join(slices, "_slice").withColumn("_at", F.col("_start") + F.col("_at") - 1)
    shard = F.floor(F.col("_at").cast("long") * F.lit(n_shards).cast("long") / F.lit(max(total, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total).cast("long") / n_shards)
    placed = placed.withColumn("shard", shard).withColumn("slot", (F.col("_at") - first).cast("long"))
    places = placed.groupBy("_id", "_key").agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("_places"))
    nth = F.row_number().over(Window.partitionBy("_id", "_key").orderBy("_key"))  # rows that share an id and a source
    return (documents.withColumn("_nth", nth).join(places, ["_id", "_key"])
            .withColumn("_place", F.element_at("_places", F.col("_nth")))
            .withColumns({"shard": F.col("_place.shard"), "slot": F.col("_place.slot")})
            .drop("_key", "_id", "_nth", "_places", "_place"))

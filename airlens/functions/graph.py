"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.session import work_folder


def _stored(edges: DataFrame) -> DataFrame:
    folder = work_folder(edges.sparkSession, "components")
    edges.write.parquet(folder)
    return edges.sparkSession.read.schema(edges.schema).parquet(folder)


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each node to the least of its neighbourhood."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of them (edges point to the smaller node)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges ``a``, ``b``.

    ``component`` is the least node reachable.  Stars are merged until nothing
    changes, which takes about as many rounds as the logarithm of the longest
    chain; the number of edges never grows.  Loops and repeated edges are
    allowed; a node with nothing but a loop is left out.
    """
    edges = _stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a != b").distinct())
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
        edges = _stored(_small_star(_large_star(edges)))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

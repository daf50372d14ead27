"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import materialize


def _to_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with a > b, where all neighbours of a point to the least of them; the graph stays as connected."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
    return moved.select("e.*").filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """id and component, the least id of those connected with it, for each id in ``links`` (a, b).

    Alternating star steps: neighbours above an id are linked to its least
    neighbour, then those below. Edges stop changing once each id links
    straight to the least of its component, after few rounds even for long chains.
    """
    edges = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    sign = lambda table: tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
    before = sign(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        upper = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(_to_least(upper.distinct()), "edges")
        now = sign(edges)
        if now == before:
            break
        before = now
    ends = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return ends.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct().join(ends.select("id"), "id", "left_anti"))

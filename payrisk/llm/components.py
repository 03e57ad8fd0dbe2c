"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import written


def _least(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with the least b of its a, or a itself if that is less."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
    return edges.join(least, F.col("a") == F.col("of")).select("a", "b", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """The least id reachable from every id in ``links`` (a, b): columns id and component.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours, then its smaller ones, over to the least of them. The number
    of rounds grows with the logarithm of the longest chain. Self-links and
    repeated links have no effect; an empty table gives no rows.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _least(large)
        edges = written(
            small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
            .where("a <> b").distinct()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )

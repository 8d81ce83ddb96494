"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators.materialize import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with m, the smallest of a and all of its b.

    The minimum is aggregated before the shuffle and joined back, so a node
    with very many links needs no task that holds them all.
    """
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (smallest id reachable) of every id in ``links`` (a, b).

    Alternates two steps until nothing changes: each node hangs its larger
    neighbours, then its smaller ones, under the smallest id it sees.  The
    number of rounds grows with the logarithm of the longest path.  Links with
    a null end and links of a node to itself are ignored; no links, no rows.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = materialize(links, "links"), None
    while True:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        large = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        tied = _smallest(large)
        small = (tied.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(tied.select("a", F.col("m").alias("b"))).distinct())
        links = materialize(small, "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)

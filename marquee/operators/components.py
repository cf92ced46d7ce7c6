"""Connected components of large graphs, as Spark joins and aggregates."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


def _star(edges: DataFrame, key: str, other: str, keep: str) -> DataFrame:
    """Links every ``other`` neighbour of ``key`` to the smallest node around ``key``."""
    least = edges.groupBy(key).agg(F.min("low").alias("least"))
    linked = edges.join(least, key).select(F.col(other).alias("x"), F.col("least").alias("y"))
    if keep == "key":
        linked = linked.union(least.select(F.col(key).alias("x"), F.col("least").alias("y")))
    return linked.where("x <> y").select(F.greatest("x", "y").alias("high"), F.least("x", "y").alias("low")).distinct()


def _release_shuffles(spark: SparkSession) -> None:
    """Has the driver's JVM collect dropped plans now; Spark then deletes their shuffle files on the executors."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _settled(stars: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    ends = stars.select(F.col("high").alias("node"), F.lit(1).alias("up")).union(stars.select("low", F.lit(0)))
    roles = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return roles.where("ups > 1 OR (ups = 1 AND least = 0)").isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node that has an edge; a component is named by its smallest node.

    Stars around the smallest neighbour are formed again and again until every
    node hangs on the root of its component; the number of rounds grows with
    the logarithm of the longest path. Only the answer of that test leaves the
    cluster, and each round is checkpointed to shared storage, after which the
    shuffle files of the round before are let go. Self-links and NULLs are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    while not _settled(stars):
        # Larger neighbours of a node move to the smallest node around it.
        around = stars.withColumn("mid", F.col("low"))
        least = stars.groupBy(F.col("high").alias("mid")).agg(F.min("low").alias("least"))
        moved = around.join(least, "mid", "left").select("high", F.coalesce("least", "low").alias("low"))
        moved = moved.union(least.select(F.col("mid").alias("high"), F.col("least").alias("low"))).distinct()
        # Smaller neighbours of a node, and the node, move to the smallest of them.
        stars = _star(moved, "high", "low", keep="key").checkpoint()
        del around, least, moved
        _release_shuffles(edges.sparkSession)
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)

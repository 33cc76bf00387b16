"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stage


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has two integer columns, ``a`` and ``b``; nodes without a link to
    another node are not returned.  Links are rewired to ever smaller nodes until
    every node hangs directly on its component's smallest, which takes a number
    of turns that grows with the logarithm of the longest chain.  Each turn is
    written to the shared checkpoint folder.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        links = stage(_towards_smallest(_larger_to_smallest(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest neighbour, or on itself if it is smaller."""
    smallest = (links.select(F.col("b").alias("node"), F.col("b").alias("near"))
                .unionByName(links.select(F.col("a").alias("node"), F.col("b").alias("near")))
                .groupBy("node").agg(F.min("near").alias("smallest")))
    return links.join(smallest, F.col("b") == F.col("node")).select("a", F.col("smallest").alias("b")).distinct()


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("smallest"))
    moved = links.join(smallest, F.col("a") == F.col("node"))
    return (moved.select(F.col("b").alias("a"), F.col("smallest").alias("b")).where("a <> b")
            .unionByName(smallest.select(F.col("node").alias("a"), F.col("smallest").alias("b"))).distinct())

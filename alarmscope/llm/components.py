"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmscope.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (BIGINT ``a``, ``b``).

    A component is named by its smallest node.  Each round first points every
    larger neighbour of a node, then every smaller one, at the smallest node
    the neighbourhood knows.  That keeps components apart and whole, never adds
    links, and ends with a star around each smallest node after a number of
    rounds that grows with the logarithm of the longest chain.  Neighbourhood
    minima are map-side-combined aggregates, so a node with very many links is
    no burden on one task.  Self links, repeated links and both directions of
    a link are welcome; links with a null end are ignored.
    """
    now = saved(_tidy(links.where("a is not null and b is not null")))
    before = None
    while (state := _digest(now)) != before:
        before = state
        now = saved(_tidy(_towards_smallest(_towards_smallest(now, larger=True), larger=False)))
    stars = now.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(now.select(F.col("a").alias("node"), F.col("a").alias("component"))).distinct()


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its smaller to its larger end."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its smallest one."""
    flipped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(flipped) if larger else flipped
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    moved = around.join(least, F.col("a") == F.col("n"))
    if larger:
        return moved.where("b > a").select(F.col("m").alias("a"), "b")
    return moved.select(F.col("m").alias("a"), "b").unionByName(least.select(F.col("m").alias("a"), F.col("n").alias("b")))

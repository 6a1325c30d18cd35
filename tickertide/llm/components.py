"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.work import Stages


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns a and b), the smallest node it is connected to.

    Links are rewired in turns: every node hands its larger neighbours to the
    smallest one it knows, then does the same with its smaller neighbours.
    This ends when each component is a star around its smallest node, usually
    after a few turns.  A node with many links is spread by the joins.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    stages, state = Stages(links.sparkSession, "links"), None
    links = stages.write(links)
    while True:
        after = _state(links)
        if after == state:
            break
        state = after
        links = stages.write(_towards_least(links, larger=True))
        links = stages.write(_towards_least(links, larger=False).distinct())
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _state(links: DataFrame) -> tuple:
    """Count and hash sum of the links, to tell whether a turn changed any."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to the least node next to it."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("centre"), F.least("a", "least").alias("least"))
    moved = around.join(least, F.col("a") == F.col("centre"))
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select(F.col("centre").alias("a"), F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)
    return moved.where("a <> b")

"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discreet.session import job_dir
from discreet.sources.tables import write_table


def _least(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself.

    With ``keep_larger`` each node passes on its larger neighbours, else its
    smaller ones and itself; taking turns shrinks every component to a star.
    """
    if keep_larger:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = links.join(least, "a")
    if keep_larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has one link to a smaller node, or only links from larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    roles = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return roles.agg(F.max(F.col("down") + F.least("down", "up"))).first()[0] in (None, 1)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the least node of its component, ``component``, for every node but that least one.

    ``links`` has two columns of ids.  Minima are formed before each shuffle
    and joins split skewed nodes, so one node may have any number of links.
    Each round is written to the shared folder, and only the answer whether
    it was the last reaches the driver.  Loops and repeated links change nothing.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col("a") != F.col("b")).distinct()
    while True:
        links = write_table(_least(_least(links, True), False), job_dir(links.sparkSession, "components"))
        if _are_stars(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

"""Linking masked numbers back to their owners by nearest value.

An attacker who knows the original values links each masked value to the
nearest one.  Finding it needs no comparison of every pair: originals and
masked values are sorted together over range partitions, where the nearest
original stands next to a masked value, or at the edge of a partition beside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from discreet.operators.clean import q
from discreet.session import job_dir
from discreet.sources.tables import write_table


def nearest_values(points: DataFrame, values: DataFrame, by: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """For each distinct point, how far the nearest value is and how many rows hold one that near.

    ``points`` has the columns ``by`` and ``at``; ``values`` has ``by``, ``at``
    and ``n``, the rows with that value, each value once.  Adds ``distance``
    and ``near`` to the points.  Values below and above at the same distance
    both count.  A group without values gives NULL and 0.

    ``keep`` names further columns of the points to return.  Then every row of
    ``points`` is answered, also those with equal points.
    """
    by, keep = list(by), list(keep)
    known = values.select(*map(q, by), "at", F.struct("at", "n").alias("_value"))
    asked = points.select(*map(q, by), "at", *map(q, keep)) if keep else points.select(*map(q, by), "at").distinct()
    both = known.unionByName(asked, allowMissingColumns=True)
    # By the kept columns too, so that many equal points need not share a
    # partition.  The value they equal has NULL there and comes before them.
    # Stored, so that the edges below belong to the same partitions.
    ranged = both.repartitionByRange(*map(q, by), "at", *map(q, keep)).withColumn("part", F.spark_partition_id())
    ranged = write_table(ranged, job_dir(points.sparkSession, "nearest-values"))

    # One row per partition and group: the nearest values in the partitions before and after.
    edges = ranged.groupBy("part", *map(q, by)).agg(F.min("_value").alias("least"), F.max("_value").alias("most"))
    before, after = (
        Window.partitionBy(*map(q, by)).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("part"), F.desc("part"))
    )
    beside = F.array(F.last("most", ignorenulls=True).over(before), F.last("least", ignorenulls=True).over(after))
    edges = edges.select("part", *map(q, by), beside.alias("beside")).select("part", *map(q, by), F.explode("beside").alias("_value"))
    edges = edges.where("_value is not null").withColumn("at", F.col("_value.at"))
    # A value comes before the points that equal it, so one order serves both sides.
    row = f"ignore nulls over (partition by {', '.join(['part', *map(q, by)])} order by at, _value is null)"
    sides = (
        ranged.unionByName(edges, allowMissingColumns=True)
        .select("*", F.expr(f"last(_value) {row}").alias("below"), F.expr(f"lead(_value) {row}").alias("above"))
        .where("_value is null")
    )
    under, over = F.col("at") - F.col("below.at"), F.col("above.at") - F.col("at")
    distance = F.least(under, over)
    count = lambda side, gap: F.when(gap == distance, F.col(f"{side}.n")).otherwise(0)
    # A value that equals the point is its neighbour on both sides.
    near = F.when(distance == 0, F.col("below.n")).otherwise(F.coalesce(count("below", under), F.lit(0)) + F.coalesce(count("above", over), F.lit(0)))
    return sides.select(
        *map(q, by), "at", *map(q, keep), distance.alias("distance"), F.coalesce(near, F.lit(0)).cast("long").alias("near")
    )


def linkage_risk(masked: DataFrame, group: str, method: str, unmasked: str, max_categories: int) -> DataFrame:
    """Expected correct links per ``group`` and masking ``method``.

    ``masked`` has both columns, ``original`` and ``value`` (the original after
    masking); the method named ``unmasked`` holds every original as it is.  A
    link picks one of the nearest originals at random, so it is right with one
    over their number, if the row's own original is among them.  Groups of at
    most ``max_categories`` distinct originals are categorical: numeric masking
    does not apply, and only ``unmasked`` is reported.

    Returns ``group``, ``method``, ``records``, ``expected_hits`` and ``rate``.
    Rows without an original count nowhere, but their group is still reported.
    """
    spark = masked.sparkSession
    cells = masked.groupBy(q(group), q(method), "original", "value").agg(F.count("original").alias("n"))
    cells = write_table(cells, job_dir(spark, "masked-values"))
    values = cells.where((F.col(q(method)) == unmasked) & F.col("original").isNotNull()).select(
        q(group), F.col("original").alias("at"), "n"
    )
    # One row per group.
    kinds = F.broadcast(values.groupBy(F.col(q(group)).alias("_group")).agg(F.count("*").alias("kinds")))
    used = cells.join(kinds, F.col(q(group)) == F.col("_group"), "left").where(
        (F.col(q(method)) == unmasked) | (F.col("kinds") > max_categories)
    )
    # Masked values take their originals along, so no answer has to be joined back.
    linkable = F.col(q(group)).isNotNull() & F.col("value").isNotNull()
    near = nearest_values(used.where(linkable).withColumnRenamed("value", "at"), values, [group], ["original", method, "n"])
    hit = F.when(F.abs(F.col("original") - F.col("at")) == F.col("distance"), F.col("n") / F.col("near")).otherwise(0.0)
    linked = near.select(q(group), q(method), "n", hit.alias("hits")).unionByName(
        used.where(~linkable).select(q(group), q(method), "n", F.lit(0.0).alias("hits"))
    )
    found = linked.groupBy(q(group), q(method)).agg(F.sum("n").alias("records"), F.sum("hits").alias("expected_hits"))
    return found.select("*", F.try_divide("expected_hits", "records").alias("rate"))

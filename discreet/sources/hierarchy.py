"""Generalization hierarchies.

A hierarchy maps each value of a quasi-identifier to a label per level:
level 0 is the value itself and the top level is ``*``.  In a table it is
held in long form, one row per ``(attribute, value, level, label)``, so the
same join serves every attribute and level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet.functions import text_of

HIERARCHY_SCHEMA = "attribute string, value string, level int, label string"


def load_hierarchy(lines: DataFrame) -> DataFrame:
    """Turn ``(attribute, value, levels ARRAY<STRING>)`` lines into long form.

    Exactly repeated lines count once.  Two lines for the same attribute and
    value that disagree are an error (checked eagerly; the lines table is a
    small reference table).  Level 0 has ``label = value``; level ``i``
    (``i >= 1``) has ``label = levels[i - 1]``.
    """
    distinct_lines = lines.select("attribute", "value", "levels").dropDuplicates()
    conflicts = (
        distinct_lines.groupBy("attribute", "value")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .collect()
    )
    if conflicts:
        pairs = ", ".join(f"{r['attribute']}={r['value']!r}" for r in conflicts)
        raise ValueError(f"hierarchy lines disagree for {pairs}")
    base = distinct_lines.select(
        "attribute", "value", F.lit(0).alias("level"), F.col("value").alias("label")
    )
    upper = distinct_lines.select(
        "attribute",
        "value",
        F.posexplode("levels").alias("pos", "label"),
    ).select("attribute", "value", (F.col("pos") + 1).alias("level"), "label")
    return base.unionByName(upper)


def hierarchy_depth(hierarchy: DataFrame) -> dict[str, int]:
    """The top level of each attribute (a small aggregation)."""
    rows = hierarchy.groupBy("attribute").agg(F.max("level").alias("top")).collect()
    return {r["attribute"]: int(r["top"]) for r in rows}


def build_star_hierarchy(df: DataFrame, qi: Sequence[str]) -> DataFrame:
    """Two-level hierarchy from every value of each QI to ``*``.

    One row per QI and distinct value (rendered as text; NULL is a value of
    its own), with ``label = '*'``: ``(attribute, value, label)``.
    """
    stacked = df.select([text_of(c).alias(c) for c in qi]).unpivot(
        ids=[], values=list(qi), variableColumnName="attribute", valueColumnName="value"
    )
    return stacked.groupBy("attribute", "value").agg(F.lit("*").alias("label"))


def write_hierarchy(hierarchy: DataFrame, directory: str) -> None:
    """Write one headerless two-field CSV file set per attribute: value, label.

    Files land in ``directory/attribute=<name>/``.  An empty field stands
    for a NULL value.
    """
    (
        hierarchy.select("attribute", "value", "label")
        .repartition("attribute", "value")
        .write.mode("overwrite")
        .partitionBy("attribute")
        .option("header", False)
        .csv(directory)
    )


def write_hierarchy_lines(lines: DataFrame, directory: str) -> None:
    """Write ``(attribute, value, levels ARRAY<STRING>)`` lines as headerless CSV files.

    Each attribute gets its folder ``directory/attribute=<name>/``.  A line is
    a value and its labels in level order.  All fields are quoted, so commas
    and quotes in labels stay; line breaks in them are not supported.
    """
    fields = F.transform(
        F.concat(F.array("value"), F.col("levels")), lambda x: F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    )
    lines.select("attribute", F.array_join(fields, ",").alias("line")).write.partitionBy("attribute").text(directory)


def read_hierarchy(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read headerless CSV hierarchies, field ``i`` being level ``i``.

    ``paths`` maps an attribute to a file or folder.  Fields are read as
    text (never type-inferred) so that the labels match values rendered with
    :func:`discreet.functions.text_of`.  Quoted fields may hold commas and
    doubled quotes.  Repeated lines count once.  Returns the long form.
    """
    parts = []
    for attribute, path in paths.items():
        raw = spark.read.option("header", False).option("inferSchema", False).option("escape", '"').csv(path)
        fields = F.array(*[F.col(c) for c in raw.columns])
        parts.append(
            raw.select(
                F.lit(attribute).alias("attribute"),
                F.col(raw.columns[0]).alias("value"),
                F.posexplode(fields).alias("level", "label"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates()


def uncovered_values(df: DataFrame, hierarchy: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Values of some columns that have no line in a hierarchy, with the rows that hold them.

    Values are compared as exact text.  NULL never has a line.  Returns
    ``(attribute, value, rows, pct)``, ``pct`` being the share of all rows.
    """
    stacked = df.select([text_of(c).alias(c) for c in attributes]).unpivot(
        ids=[], values=list(attributes), variableColumnName="attribute", valueColumnName="value"
    )
    counted = stacked.groupBy("attribute", "value").agg(F.count("*").alias("rows"))
    known = hierarchy.where("value is not null").select("attribute", "value").distinct()
    total = df.agg(F.count("*")).scalar()
    return counted.join(known, ["attribute", "value"], "left_anti").select("*", (100 * F.col("rows") / total).alias("pct"))


def read_star_hierarchy_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read back a folder written by :func:`write_hierarchy` in long form."""
    raw = (
        spark.read.option("header", False)
        .schema("value string, label string, attribute string")
        .csv(directory)
    )
    return raw.select(
        "attribute",
        "value",
        F.posexplode(F.array("value", "label")).alias("level", "label"),
    ).dropDuplicates()

"""Removal of boilerplate lines by their frequency within a site.

A line that stands on a large share of one site's pages is navigation, a
notice or a slogan, whatever it says.  The share is relative to the site, so
small sites are cleaned as well as large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discreet.session import job_dir
from discreet.sources.tables import write_table


def boilerplate_lines(docs: DataFrame, max_ratio: float, min_docs: int) -> DataFrame:
    """Per site, the hashes of its boilerplate lines with the first document of each.

    ``docs`` has ``id``, ``site`` and ``text``.  A site has at most
    ``lines per page / max_ratio`` such lines, which bounds the map.  Both
    counts are summed before the shuffle, so a site with a third of all rows
    is no hot group.
    """
    lines = docs.select("id", "site", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    seen = (
        lines.where(F.trim("line") != "")
        .groupBy("site", F.xxhash64("line").alias("hash"))
        .agg(F.count("*").alias("n"), F.min("id").alias("first"))
        .where(F.col("n") >= min_docs)
    )
    pages = docs.groupBy("site").agg(F.count("*").alias("pages"))
    return (
        seen.join(pages, "site")
        .where(F.col("n") > max_ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.map_from_entries(F.collect_list(F.struct("hash", "first"))).alias("drops"))
    )


def drop_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    site_col: str = "source",
    text_col: str = "text",
    max_ratio: float = 0.1,
    min_docs: int = 2,
) -> DataFrame:
    """Drop the lines that stand in over ``max_ratio`` of a site's documents.

    The document with the smallest id keeps its copy, so no line vanishes from
    the corpus.  A line must stand in at least ``min_docs`` documents: on a
    small site every line has a large share.  Returns all columns of
    ``docs``, ``text_col`` without those lines, and then ``n_lines`` and
    ``n_dropped`` in place of any columns of these names.

    Blank lines stay.  A null text stays null with 0 lines.  Documents without
    a site keep all lines.  Each row counts as a page, repeated rows too; rows
    that share the smallest id all keep the line.  An empty table gives an
    empty result.
    """
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(site_col).alias("site"),
        F.col(text_col).cast("string").alias("text"),
        F.struct(*(docs[c] for c in others)).alias("row"),
    )
    drops = boilerplate_lines(rows.where(F.col("site").isNotNull()), max_ratio, min_docs)
    # Stored, the short list has a known size, so Spark can send it to the texts instead of moving them.
    drops = write_table(drops, job_dir(docs.sparkSession, "boilerplate-lines"))
    lines = F.split("text", "\n")
    first = lambda line: F.element_at("drops", F.xxhash64(line))
    kept = F.filter(lines, lambda line: first(line).isNull() | (first(line) == F.col("id")))
    return (
        rows.join(drops, "site", "left")
        .withColumn("kept", F.when(F.col("drops").isNull(), lines).otherwise(kept))
        .select(
            *(F.col("row")[c].alias(c) for c in others),
            F.array_join("kept", "\n").alias(text_col),
            F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("n_dropped"),
        )
    )

"""Latest-submission deduplication, upserts and duplicate measurement.

Questionnaire tables hold resubmissions, exact repeats and late arrivals.
The current answers of a participant are their latest submission: the row
with the greatest ``submitted_at``, a NULL time being older than any time.

The reduction is one hash-partitioned aggregation taking the maximum of
``struct(submitted_at, <other columns>)`` per key.  Struct order compares
fields left to right with NULL first, so the maximum is the latest row, and
ties between different rows are broken by their values, deterministically.
The aggregation is partial on the map side: a single key holding a large
share of all rows (a test account, say) is reduced inside every map task
before the shuffle, so no task ever receives its raw rows.  The same merge
is associative, commutative and idempotent, which makes it an upsert: merging
a target with new rows, in any order or batch split, gives the same table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discreet.operators.clean import q

KEY = "participant_id"
TIME = "submitted_at"


def latest_struct(df: DataFrame, key: str = KEY, order: str = TIME) -> tuple[list[str], F.Column]:
    """The ordering struct of a row: ``(order, other columns...)``."""
    rest = [c for c in df.columns if c not in (key, order)]
    return rest, F.struct(F.col(q(order)).alias(order), *[F.col(q(c)).alias(c) for c in rest])


def latest_per_key(df: DataFrame, key: str = KEY, order: str = TIME) -> DataFrame:
    """One row per non-null key: its latest row by ``order``, columns unchanged."""
    rest, row = latest_struct(df, key, order)
    merged = df.filter(F.col(q(key)).isNotNull()).groupBy(q(key)).agg(F.max(row).alias("_row"))
    out = merged.select(F.col(q(key)), "_row.*")
    return out.select([q(c) for c in df.columns])


def upsert_latest(target: DataFrame, incoming: DataFrame, key: str = KEY, order: str = TIME) -> DataFrame:
    """Merge ``incoming`` rows into ``target``: new keys are inserted and a
    key's row is replaced only by a newer one.  Re-running with rows already
    merged changes nothing."""
    return latest_per_key(target.unionByName(incoming.select(target.columns)), key, order)


def typed_stack(parts: Mapping[str, DataFrame], key: str = KEY, order: str = TIME) -> DataFrame:
    """Stack parts as ``(key, part structs...)`` with NULL structs typed per part."""
    names = list(parts)
    rows = {}
    for name, df in parts.items():
        if order in df.columns:
            _, rows[name] = latest_struct(df, key, order)
        else:
            rows[name] = F.struct(*[F.col(q(c)).alias(c) for c in df.columns if c != key])
    # Resolve each part's struct type once so the NULL placeholders match it.
    types = {n: parts[n].select(rows[n].alias("r")).schema["r"].dataType for n in names}
    stacked = None
    for name in names:
        df = parts[name]
        cols = [F.col(q(key)).alias(key)]
        for other in names:
            cols.append((rows[name] if other == name else F.lit(None).cast(types[other])).alias(other))
        piece = df.filter(F.col(q(key)).isNotNull()).select(cols)
        stacked = piece if stacked is None else stacked.unionByName(piece)
    return stacked


def merge_latest(parts: Mapping[str, DataFrame], key: str = KEY, order: str = TIME) -> DataFrame:
    """Latest row per key of several tables, joined on the key, in one shuffle.

    ``parts`` maps a part name to a table holding ``key``, ``order`` (if the
    part is time-stamped) and its columns.  The result has the key and one
    struct column per part, NULL where the key is absent from that part.

    This equals a chain of full outer joins of each part's
    :func:`latest_per_key`, but plans a single exchange: the parts are
    stacked with one struct column each, and one aggregation takes the
    maximum struct per key and part.  A chain of outer joins would shuffle
    every part and re-shuffle after each join, since the coalesced key loses
    its partitioning.
    """
    stacked = typed_stack(parts, key, order)
    return stacked.groupBy(key).agg(*[F.max(n).alias(n) for n in parts])


def duplicate_report(tables: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Per table: rows, exact repeats, NULL ids and resubmitting ids.

    ``exact_repeats`` is rows minus distinct rows (NULL equal to NULL);
    ``resubmitters`` counts non-null ids with two or more distinct rows.
    Each table is grouped by all of its columns once (hashing whole rows
    spreads a hot id over many tasks), then the distinct rows are grouped by
    id with map-side partial counts.
    """
    out = None
    for name, df in tables.items():
        distinct_rows = df.groupBy([q(c) for c in df.columns]).agg(F.count("*").alias("_n"))
        per_id = (
            distinct_rows.filter(F.col(q(key)).isNotNull())
            .groupBy(q(key))
            .agg(F.count("*").alias("_versions"))
            .agg(F.count_if(F.col("_versions") >= 2).alias("resubmitters"))
        )
        totals = distinct_rows.agg(
            F.sum("_n").alias("rows"),
            (F.sum("_n") - F.count("*")).alias("exact_repeats"),
            F.sum(F.when(F.col(q(key)).isNull(), F.col("_n")).otherwise(0)).alias("null_ids"),
        )
        row = totals.select(
            F.lit(name).alias("source_table"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.col("exact_repeats"), F.lit(0)).cast("long").alias("exact_repeats"),
            F.coalesce(F.col("null_ids"), F.lit(0)).cast("long").alias("null_ids"),
            per_id.select(F.col("resubmitters").cast("long")).scalar().alias("resubmitters"),
        )
        out = row if out is None else out.unionByName(row)
    return out

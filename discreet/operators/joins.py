"""Joins of per-participant tables.

:func:`merge_instruments` is the general full outer join of tables keyed by
participant; when every table has at most one row per key, prefer
:func:`discreet.operators.dedup.merge_latest`, which does the same in one
shuffle.  :func:`suppressed_records` lists what a release left out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discreet.operators.clean import q


def merge_instruments(tables: Mapping[str, DataFrame], key: str = "participant_id") -> DataFrame:
    """Full outer equi-join of several tables on ``key``.

    NULL keys never match (unknown people must not be merged).  A non-key
    column whose name occurs in more than one table is suffixed with its
    table name (``score_audit``); duplicate keys multiply, as in any join.
    """
    counts: dict[str, int] = {}
    for df in tables.values():
        for c in df.columns:
            if c != key:
                counts[c] = counts.get(c, 0) + 1
    out = None
    for name, df in tables.items():
        renamed = df.select(
            F.col(q(key)).alias(key),
            *[F.col(q(c)).alias(f"{c}_{name}" if counts[c] > 1 else c) for c in df.columns if c != key],
        )
        out = renamed if out is None else out.join(renamed, on=key, how="full")
    return out


def suppressed_records(original: DataFrame, released: DataFrame, key: str = "participant_id") -> DataFrame:
    """Rows of ``original`` whose key does not appear in ``released`` (anti join)."""
    return original.join(released.select(F.col(q(key)).alias("_rk")), F.col(q(key)) == F.col("_rk"), "left_anti")

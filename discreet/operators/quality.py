"""Intake checks: quarantine of bad rows and coverage across questionnaires."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from discreet.operators.clean import q
from discreet.operators.dedup import KEY, TIME

# Valid answer ranges per questionnaire: (column prefixes, low, high).
# Items outside these (other than NULL and -999) are out of range.
ITEM_RANGES: dict[str, list[tuple[tuple[str, ...], float, float]]] = {
    "alcohol_audit": [(("audit_q",), 0, 4)],
    "health_history": [(("nimh_rv_clinhx_", "CLIN_HX_STOMACH"), 0, 6)],
    "mental_health": [(("dsm5_", "broad_psychpath"), 0, 4)],
    "health_rating": [(("MEDICAL_HEALTH", "MENTAL_HEALTH", "OVERALL_HEALTH"), 0, 100)],
    "whodas": [(("who_s",), 0, 4), (("who_h",), 0, 30)],
    "bai": [(("bai_",), 0, 3)],
    "bdi": [(("bdi_",), 0, 3)],
    "ace": [(("ace_",), 0, 1)],
    "demographics": [],
}
SENTINEL = -999


def _out_of_range(df: DataFrame, ranges) -> Column:
    """True when any numeric item holds a value other than NULL, -999 and its range."""
    bad = F.lit(False)
    for f in df.schema.fields:
        for prefixes, lo, hi in ranges:
            if f.name.startswith(prefixes) and f.dataType.typeName() in ("integer", "long", "short", "double", "float"):
                x = F.col(q(f.name))
                ok = x.isNull() | (x == F.lit(SENTINEL)) | x.between(lo, hi)
                if isinstance(f.dataType, FractionalType):
                    ok = ~F.isnan(x) & ok | x.isNull()
                bad = bad | ~F.coalesce(ok, F.lit(False))
                break
    return bad


def flag_rows(
    tables: Mapping[str, DataFrame],
    participants: DataFrame,
    ranges: Mapping[str, list] = ITEM_RANGES,
) -> dict[str, DataFrame]:
    """Each table's rows with a sorted ``reasons`` array (empty when clean).

    Reasons: ``null_id``, ``unknown_id`` (no exact match in
    ``participants``), ``null_time`` and ``out_of_range``.  ``participants``
    holds each id once, so the id check is a plain left join: AQE broadcasts
    the ids when small and splits a skewed id's partition otherwise.
    """
    known = participants.select(F.col(KEY).alias("_known_id"))
    out = {}
    for name, df in tables.items():
        j = df.join(known, df[KEY] == F.col("_known_id"), "left")
        reasons = F.array_sort(
            F.filter(
                F.array(
                    F.when(F.col(KEY).isNull(), F.lit("null_id")),
                    F.when(F.col(KEY).isNotNull() & F.col("_known_id").isNull(), F.lit("unknown_id")),
                    F.when(F.col(TIME).isNull(), F.lit("null_time")),
                    F.when(_out_of_range(df, ranges.get(name, [])), F.lit("out_of_range")),
                ),
                lambda x: x.isNotNull(),
            )
        )
        out[name] = j.select(*[F.col(q(c)) for c in df.columns], reasons.alias("reasons"))
    return out


def quarantine(
    tables: Mapping[str, DataFrame],
    participants: DataFrame,
    ranges: Mapping[str, list] = ITEM_RANGES,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split incoming rows into a quarantine table and clean rows per table.

    The quarantine has ``(source_table, participant_id, submitted_at,
    reasons)`` with the reasons sorted; clean rows pass on unchanged.
    """
    flagged_all = None
    clean = {}
    for name, flagged in flag_rows(tables, participants, ranges).items():
        clean[name] = flagged.filter(F.size("reasons") == 0).drop("reasons")
        bad = flagged.filter(F.size("reasons") > 0).select(
            F.lit(name).alias("source_table"), F.col(KEY), F.col(TIME), "reasons"
        )
        flagged_all = bad if flagged_all is None else flagged_all.unionByName(bad)
    return flagged_all, clean


def repair_ids(tables: Mapping[str, DataFrame], registered: DataFrame, key: str = KEY) -> DataFrame:
    """Ids of some tables that aren't registered as they stand, and the registered ids they mean.

    Two ids are alike if they differ only in case and in white space around
    them.  Returns one row per table and id: ``source_table``, ``key``,
    ``rows``, ``repaired_id`` (the one registered id that is alike, else NULL)
    and ``outcome``: repaired, ambiguous (several are alike) or unknown.
    """
    alike = lambda c: F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    ids = registered.select(key).where(F.col(key).isNotNull()).distinct()
    counted = reduce(
        DataFrame.unionAll,
        (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("rows")).select(F.lit(name).alias("source_table"), "*")
         for name, df in tables.items()),
    )
    known = ids.groupBy(alike(key).alias("_alike")).agg(F.count("*").alias("_n"), F.min(key).alias("_id"))
    outcome = F.when(F.col("_n") == 1, "repaired").when(F.col("_n") > 1, "ambiguous").otherwise("unknown")
    return (
        counted.join(ids, key, "left_anti")
        .withColumn("_alike", alike(key))
        .join(known, "_alike", "left")
        .select("source_table", key, "rows", F.when(F.col("_n") == 1, F.col("_id")).alias("repaired_id"), outcome.alias("outcome"))
    )


def instrument_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many participants appear in how many of the tables.

    Every table contributes its distinct non-null ids (deduplicated on the
    map side), one aggregation counts the tables per id, and a second
    counts ids per number of tables: ``(sources, participants)``.
    """
    stacked = None
    for i, (name, df) in enumerate(tables.items()):
        part = df.select(F.col(KEY).alias("id"), F.lit(i).alias("src")).filter(F.col("id").isNotNull())
        stacked = part if stacked is None else stacked.unionByName(part)
    per_id = stacked.groupBy("id").agg(F.count_distinct("src").cast("int").alias("sources"))
    return per_id.groupBy("sources").agg(F.count("*").cast("long").alias("participants"))

"""Declared schemas of the raw questionnaire tables.

Ingest enforces them: a missing column or a column of another type is an
error before any row is read, rather than a silent cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from discreet.operators.clean import q

# The nine questionnaire tables.
QUESTIONNAIRES = (
    "alcohol_audit",
    "health_history",
    "mental_health",
    "health_rating",
    "whodas",
    "demographics",
    "bai",
    "bdi",
    "ace",
)


def _schema(items: list[str], item_type=IntegerType(), extra: list[StructField] | None = None) -> StructType:
    fields = [StructField("participant_id", StringType())]
    fields += [StructField(c, item_type) for c in items]
    fields += extra or []
    fields.append(StructField("submitted_at", TimestampType()))
    return StructType(fields)


MENTAL_HEALTH_ITEMS = [
    "dsm5_1_bl",
    "dsm5_2_bl",
    "dsm5_3_bl",
    "broad_psychpath4",
    "broad_psychpath5",
    "dsm5_6_bl",
    "dsm5_7_bl",
    "dsm5_8_bl",
    "broad_psychpath9",
    "broad_psychpath10",
    "dsm5_12_bl",
    "dsm5_13_bl",
    "dsm5_14_bl",
    "dsm5_15_bl",
    "broad_psychpath16",
    "broad_psychpath17",
    "dsm5_18_bl",
    "dsm5_19_bl",
    "broad_psychpath22",
]

INSTRUMENT_SCHEMAS: dict[str, StructType] = {
    "alcohol_audit": _schema([f"audit_q{i}" for i in range(1, 11)]),
    "mental_health": _schema(MENTAL_HEALTH_ITEMS),
    "health_rating": _schema(["MEDICAL_HEALTH", "MENTAL_HEALTH", "OVERALL_HEALTH"], DoubleType()),
    "whodas": _schema([f"who_s{i}" for i in range(1, 13)] + [f"who_h{i}" for i in range(1, 4)]),
    "bai": _schema([f"bai_{i}" for i in range(1, 22)]),
    "bdi": _schema([f"bdi_{i}" for i in range(1, 22)]),
    "ace": _schema([f"ace_{i}" for i in range(1, 11)]),
}


def check_schema(df: DataFrame, declared: StructType) -> DataFrame:
    """Select the declared columns in order, failing on a missing or mistyped one."""
    problems = []
    for f in declared.fields:
        if f.name not in df.columns:
            problems.append(f"missing {f.name}")
        elif df.schema[f.name].dataType != f.dataType:
            problems.append(f"{f.name} is {df.schema[f.name].dataType.simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError("input does not match the declared schema: " + "; ".join(problems))
    return df.select([q(f.name) for f in declared.fields])

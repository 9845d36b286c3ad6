"""Jobs over single questionnaire tables: scoring, cleaning and intake.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
file per table, and returns a DataFrame.  Jobs that the pipeline must also
persist (the upsert target, the clean ingest, the quarantine) write under a
fresh folder of the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet.operators import clean, dedup, quality
from discreet.operators.deliveries import LatestTable
from discreet.plans import instruments as ins
from discreet.plans.schemas import INSTRUMENT_SCHEMAS, QUESTIONNAIRES, check_schema
from discreet.session import job_dir
from discreet.sources.tables import read_table, write_table


def audit_category_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alcohol-use screen category (0, 1 or 3) per participant's latest form."""
    return ins.score_audit(read_table(spark, data_dir, "alcohol_audit"))


def health_history_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest health history per participant with fixed and sparse columns
    dropped, -999 as NULL and family-history codes as 1 (yes) / 0 (no)."""
    hh = read_table(spark, data_dir, "health_history")
    sparse = clean.sparse_columns(clean.normalize_headers(hh), ins.SPARSE_MAX_PCT, exclude=[dedup.KEY])
    return ins.prepare_health_history(hh, sparse)


def dsm5_symptom_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten 0/1 symptom flags and the smoking item per participant."""
    return ins.score_dsm5(read_table(spark, data_dir, "mental_health"))


def health_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three health sliders banded poor / fair / good per participant."""
    return ins.band_health_rating(read_table(spark, data_dir, "health_rating"))


def whodas_disability_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disability schedule mean item score, banded none to extreme."""
    return ins.score_whodas(read_table(spark, data_dir, "whodas"))


def demographics_generalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band and grouped race, education, marital status and employment."""
    return ins.generalize_demographics(read_table(spark, data_dir, "demographics"))


def bilingual_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 bilingual flag from the two free-text language answers."""
    return ins.derive_bilingual(read_table(spark, data_dir, "demographics"))


def ace_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Childhood-adversity checklist total per participant."""
    return ins.score_ace(read_table(spark, data_dir, "ace"))


def bai_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anxiety inventory total and severity band per participant."""
    return ins.score_bai(read_table(spark, data_dir, "bai"))


def bdi_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depression inventory total and severity band per participant."""
    return ins.score_bdi(read_table(spark, data_dir, "bdi"))


def latest_submission_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert mental-health submissions into a current table keyed by participant.

    ``target`` is the folder of the table, which later runs can go on with; by
    default a new one is made.  Merging the same submissions again changes
    nothing, and a failed run leaves the table as it was.
    """
    table = LatestTable(spark, target or f"{job_dir(spark, 'latest_submission_upsert')}/target")
    table.merge(read_table(spark, data_dir, "mental_health"))
    return table.read()


def instrument_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, sentinel-free copy of the raw mental-health table.

    Headers become single names, the declared schema is enforced (a missing
    column or another type fails the job), every integer -999 becomes NULL,
    and the result is written as the clean table.  Rows are not deduplicated.
    """
    raw = clean.normalize_headers(read_table(spark, data_dir, "mental_health"))
    declared = INSTRUMENT_SCHEMAS["mental_health"]
    typed = check_schema(raw, declared)
    cleaned = clean.null_sentinels(typed, columns=[f.name for f in declared.fields if f.dataType.typeName() == "integer"])
    return write_table(cleaned, f"{job_dir(spark, 'instrument_clean_ingest')}/mental_health")


def intake_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows of the nine questionnaires with their reasons.

    Each questionnaire is checked in one pass and written partitioned by
    whether the row failed.  From that copy the clean rows go on to
    ``clean/<questionnaire>`` with exactly the columns they came with, and the
    failing ones to the quarantine (source, id, time, reasons), which is
    returned.
    """
    tables = {n: read_table(spark, data_dir, n) for n in QUESTIONNAIRES}
    flagged = quality.flag_rows(tables, read_table(spark, data_dir, "participants"))
    out = job_dir(spark, "intake_quarantine")
    bad = None
    for name, df in flagged.items():
        # A 0/1 partition flag (partition discovery reads booleans back as text).
        flag = (F.size("reasons") > 0).cast("int").alias("quarantined")
        df.select("*", flag).write.mode("overwrite").partitionBy("quarantined").parquet(f"{out}/checked/{name}")
        checked = spark.read.parquet(f"{out}/checked/{name}")
        checked.filter(F.col("quarantined") == 0).select(tables[name].columns).write.parquet(f"{out}/clean/{name}")
        part = checked.filter(F.col("quarantined") == 1).select(
            F.lit(name).alias("source_table"), "participant_id", "submitted_at", "reasons"
        )
        bad = part if bad is None else bad.unionByName(part)
    return write_table(bad, f"{out}/quarantine")


def participant_id_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unregistered participant ids of the nine questionnaires, with what each was repaired to.

    Every questionnaire is written to ``repaired/<questionnaire>`` with the
    repaired ids and all else unchanged.
    """
    out = out_dir or job_dir(spark, "participant_id_repair")
    tables = {n: read_table(spark, data_dir, n) for n in QUESTIONNAIRES}
    found = write_table(quality.repair_ids(tables, read_table(spark, data_dir, "participants")), f"{out}/ids")
    for name, df in tables.items():
        ids = found.where((F.col("source_table") == name) & (F.col("outcome") == "repaired")).select(dedup.KEY, "repaired_id")
        fixed = df.join(ids, dedup.KEY, "left").withColumn(dedup.KEY, F.coalesce("repaired_id", dedup.KEY))
        fixed.select(df.columns).write.parquet(f"{out}/repaired/{name}")
    return found


def duplicate_submission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact repeats, NULL ids and resubmitters per questionnaire."""
    return dedup.duplicate_report({n: read_table(spark, data_dir, n) for n in QUESTIONNAIRES})


def instrument_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants by the number of the ten tables that hold their id."""
    names = ("participants",) + QUESTIONNAIRES
    return quality.instrument_coverage({n: read_table(spark, data_dir, n) for n in names})


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per health-history column and whether cleaning drops it."""
    hh = read_table(spark, data_dir, "health_history")
    return clean.sparse_column_report(hh, ins.SPARSE_MAX_PCT, exclude=[dedup.KEY])


def header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-name headers of the mental-health table, refusing collisions."""
    return clean.header_report(spark, read_table(spark, data_dir, "mental_health").columns)

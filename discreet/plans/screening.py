"""The per-participant screening table.

Seven sources are reduced to each participant's latest submission, scored,
and joined on ``participant_id`` (full outer: a participant missing from a
questionnaire gets NULLs there).  The join and the seven deduplications are
one shuffle: every source row is scored where it is read (the scores are
per-row expressions), stacked as ``(participant_id, struct per source)``,
and one aggregation takes each source's latest struct per participant
(see :func:`discreet.operators.dedup.merge_latest`).  Scoring before the
shuffle also narrows what is shuffled: ten audit items become one category,
twenty symptom items eleven flags.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discreet.operators.clean import normalize_headers, q, sparse_columns
from discreet.operators.dedup import KEY, TIME, merge_latest
from discreet.plans import instruments as ins

# Sources of the screening table, in column order.
SCREENING_SOURCES = (
    "alcohol_audit",
    "health_history",
    "mental_health",
    "health_rating",
    "whodas",
    "demographics",
    "participants",
)

# Quasi-identifiers of the screening table and its alcohol-use category.
SCREENING_QI = ("AGE", "GENDER", "RACE_1", "EDUCATION", "MARITAL_STATUS", "EMPLOYMENT", "BILINGUAL", "handedness")
SCREENING_SA = "Audit_Category"
# The release quasi-identifiers (lower-cased table), the direct identifier
# that is masked, and the sensitive attribute the release is audited on.
RELEASE_QI = ("age", "education", "marital_status", "employment", "bilingual", "gender")
RELEASE_IDENT = ("dissociation",)
RELEASE_SA = "race_1"


def health_history_sparse(health_history: DataFrame) -> list[str]:
    """Health-history columns over 70% missing in the table as read (eager)."""
    return sparse_columns(normalize_headers(health_history), ins.SPARSE_MAX_PCT, exclude=[KEY])


def scored_parts(
    tables: Mapping[str, DataFrame], hh_sparse: list[str], codes: Sequence[str] = ()
) -> tuple[dict[str, DataFrame], list[str]]:
    """Each source scored per row: ``(participant_id, submitted_at, scores...)``."""
    t = {name: normalize_headers(tables[name]) for name in SCREENING_SOURCES}
    col = F.col
    audit = t["alcohol_audit"]
    hh = t["health_history"]
    kept = ins.health_history_kept(hh.schema, hh_sparse)
    demo = t["demographics"]
    parts = {
        "alcohol_audit": audit.select(KEY, TIME, *ins.audit_columns(col, ins.item_columns(audit.schema))),
        "health_history": hh.select(KEY, TIME, *ins.health_history_columns(lambda n: col(q(n)), hh.schema, kept)),
        "mental_health": t["mental_health"].select(KEY, TIME, *ins.dsm5_columns(col)),
        "health_rating": t["health_rating"].select(KEY, TIME, *ins.health_rating_columns(col)),
        "whodas": t["whodas"].select(KEY, TIME, *ins.whodas_columns(col, ins.whodas_items(t["whodas"].schema))),
        "demographics": demo.select(
            KEY, TIME, *ins.demographics_columns(col), ins.bilingual_column(col), *ins.demographic_codes(col, codes)
        ),
        "participants": t["participants"].select(KEY, "handedness"),
    }
    return parts, kept


def build_screening_table(
    tables: Mapping[str, DataFrame], hh_sparse: list[str] | None = None, codes: Sequence[str] = ()
) -> DataFrame:
    """The screening table: one row per distinct non-null participant id.

    ``tables`` maps each of :data:`SCREENING_SOURCES` to its raw table.
    ``hh_sparse`` (computed when not given) lists the sparse health-history
    columns, which depends on the data and so fixes the schema before the
    plan is built.  ``codes`` names demographic answers to add as given, from
    the same submission, as ``<name>_code``.
    """
    if hh_sparse is None:
        hh_sparse = health_history_sparse(tables["health_history"])
    parts, _ = scored_parts(tables, hh_sparse, codes)
    merged = merge_latest(parts)
    cols = [F.col(KEY)]
    for name, df in parts.items():
        for c in df.columns:
            if c not in (KEY, TIME):
                cols.append(F.col(name).getField(c).alias(c))
    return merged.select(cols)

"""Questionnaire scoring and recoding.

Each instrument is written as a function from an *accessor* to a list of
named ``Column`` expressions.  The accessor maps an item name to its column:
``F.col`` for a flat table, or a struct-field lookup when the instrument's
latest row sits in a struct after :func:`discreet.operators.dedup.merge_latest`.
So one definition scores a single questionnaire table and also fills its
part of the joined screening table, where all parts are merged in one
shuffle.

The constants (bins, thresholds, recodes, typo lists) are presets that
callers may replace.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from discreet.functions import (
    any_at_least,
    band_values,
    bin_values,
    null_if_matches,
    normalize_text,
    null_sentinel,
    recode_sets,
    replace_values,
    row_mean_fixed,
    row_sum,
    split_multivalue,
    strip_text,
)
from discreet.operators.clean import normalize_headers
from discreet.operators.dedup import KEY, TIME, latest_per_key

Get = Callable[[str], Column]
INT = IntegerType()

# -- presets -------------------------------------------------------------------

# Alcohol-use screen: total 0-7 is category 0, 8-14 category 1, anything
# else (15 and above, or a negative total from uncleaned -999) category 3.
AUDIT_BANDS = [(0, 7, True, True, 0), (8, 14, True, True, 1)]
AUDIT_OTHER = 3

# Health-history columns removed before scoring: medication text, pregnancy
# and the personal-history items.
HEALTH_HISTORY_FIXED_DROPS = (
    "nimh_rv_clinhx_02",
    "PREGNANT",
    "nimh_rv_clinhx_01",
    "nimh_rv_clinhx_01_2",
    "nimh_rv_clinhx_01_3",
    "nimh_rv_clinhx_01_4",
    "nimh_rv_clinhx_01_5",
)
# Family-history codes: 0 self and 1-5 a relative become 1 (yes), 6 nobody 0.
FAMILY_HISTORY_RECODE = [((0, 1, 2, 3, 4, 5), 1), ((6,), 0)]
FAMILY_HISTORY_PREFIXES = ("nimh", "CLIN")
SPARSE_MAX_PCT = 70.0

# Cross-cutting symptom items: item number -> column name.
DSM5_ITEMS = {
    1: "dsm5_1_bl",
    2: "dsm5_2_bl",
    3: "dsm5_3_bl",
    4: "broad_psychpath4",
    5: "broad_psychpath5",
    6: "dsm5_6_bl",
    7: "dsm5_7_bl",
    8: "dsm5_8_bl",
    9: "broad_psychpath9",
    10: "broad_psychpath10",
    12: "dsm5_12_bl",
    13: "dsm5_13_bl",
    14: "dsm5_14_bl",
    15: "dsm5_15_bl",
    16: "broad_psychpath16",
    17: "broad_psychpath17",
    18: "dsm5_18_bl",
}
# Symptom flags: (output, items, threshold).
DSM5_FLAGS = [
    ("depressive_indication", (1, 2), 2),
    ("anger_indication", (3,), 2),
    ("mania_indication", (4, 5), 2),
    ("anxiety_indication", (6, 7, 8), 2),
    ("somatic_symptoms", (9, 10), 2),
    ("psychosis_indication", (12, 13), 1),
    ("sleep_indication", (14,), 2),
    ("memory_indication", (15,), 2),
    ("ocd_indication", (16, 17), 2),
    ("dissociation", (18,), 2),
]
SMOKING_ITEM = "broad_psychpath22"

# Self-rated health sliders: below 30 poor, [30, 60) fair, [60, 100] good.
HEALTH_RATING_COLUMNS = ("MEDICAL_HEALTH", "MENTAL_HEALTH", "OVERALL_HEALTH")
HEALTH_RATING_BANDS = [
    (None, 30, False, False, "poor"),
    (30, 60, True, False, "fair"),
    (60, 100, True, True, "good"),
]

# Disability schedule: mean of items 1-12, left-closed bins; 4.0 is outside.
WHODAS_EDGES = (0, 0.49, 1.49, 2.49, 3.49, 4.0)
WHODAS_LABELS = ("none", "mild", "moderate", "severe", "extreme")

# Demographic coarsening.
AGE_EDGES = (0, 20, 40, 60, 80, math.inf)
AGE_LABELS = ("< 20", "20-40", "40-60", "60-80", "> 80")
RACE_MERGE = {7: 6}
EDUCATION_GROUPS = [((1, 2, 3, 4), "higher education"), ((0,), "secondary education")]
MARITAL_GROUPS = [((2,), "in relationship"), ((1, 3, 4, 5, 6), "single")]
EMPLOYMENT_GROUPS = [((0, 1), "working"), ((2, 3, 4), "unemployed")]

# Home-language answers: typos of "english", the list separators, a phrase
# read as english, and the words that mean "no other language".
LANGUAGE_TYPOS = {"englush": "english", "enlgish": "english", "engliash": "english", "englich": "english"}
LANGUAGE_SPLIT = r"\s+and\s+|,\s*|/\s*"
LANGUAGE_ALIASES = {"the english as she is spoken": "english"}
NO_OTHER_LANGUAGE = r"\b(no|none|na|ga)\b"

# Inventories: 21 items each, totals banded.
BAI_BANDS = [(0, 7, True, True, "minimal"), (8, 15, True, True, "mild"), (16, 25, True, True, "moderate"), (26, 63, True, True, "severe")]
BDI_BANDS = [(0, 13, True, True, "minimal"), (14, 19, True, True, "mild"), (20, 28, True, True, "moderate"), (29, 63, True, True, "severe")]


# -- helpers -------------------------------------------------------------------


def _clean(get: Get, name: str) -> Column:
    """Item ``name`` with the -999 sentinel as NULL (integer items)."""
    return null_sentinel(get(name), INT)


def item_columns(schema: StructType, exclude: Sequence[str] = (KEY, TIME)) -> list[str]:
    return [f.name for f in schema.fields if f.name not in set(exclude)]


# -- instruments ---------------------------------------------------------------


def audit_columns(get: Get, items: Sequence[str]) -> list[Column]:
    """``Audit_Category`` from the summed items (sentinels are not cleaned)."""
    total = row_sum([get(c) for c in items])
    return [band_values(total, AUDIT_BANDS, AUDIT_OTHER).cast("int").alias("Audit_Category")]


def health_history_kept(schema: StructType, sparse: Sequence[str]) -> list[str]:
    """Health-history columns left after the fixed and the sparse drops."""
    gone = set(HEALTH_HISTORY_FIXED_DROPS) | set(sparse) | {KEY, TIME}
    return [f.name for f in schema.fields if f.name not in gone]


def health_history_columns(get: Get, schema: StructType, kept: Sequence[str]) -> list[Column]:
    """Sentinels nulled; family-history codes collapsed to 1 (yes) / 0 (no)."""
    out = []
    for name in kept:
        x = null_sentinel(get(name), schema[name].dataType)
        if name.startswith(FAMILY_HISTORY_PREFIXES):
            x = recode_sets(x, FAMILY_HISTORY_RECODE, keep_unmatched=True)
        out.append(x.cast(schema[name].dataType).alias(name))
    return out


def dsm5_columns(get: Get) -> list[Column]:
    """``smoking`` and the ten symptom flags."""
    out = [_clean(get, SMOKING_ITEM).alias("smoking")]
    for name, items, threshold in DSM5_FLAGS:
        out.append(any_at_least([_clean(get, DSM5_ITEMS[i]) for i in items], threshold).alias(name))
    return out


def health_rating_columns(get: Get, columns: Sequence[str] = HEALTH_RATING_COLUMNS) -> list[Column]:
    """Each slider as ``poor``, ``fair`` or ``good`` (NULL out of range)."""
    from pyspark.sql.types import DoubleType

    return [
        band_values(null_sentinel(get(c), DoubleType()), HEALTH_RATING_BANDS).alias(c) for c in columns
    ]


def whodas_columns(get: Get, items: Sequence[str]) -> list[Column]:
    """``whodas_avg_score``: the banded mean of the twelve items."""
    mean = row_mean_fixed([_clean(get, c) for c in items])
    return [bin_values(mean, WHODAS_EDGES, WHODAS_LABELS).alias("whodas_avg_score")]


def demographics_columns(get: Get) -> list[Column]:
    """Age band, gender, merged race and grouped education, marital status, employment."""
    return [
        bin_values(_clean(get, "AGE"), AGE_EDGES, AGE_LABELS).alias("AGE"),
        _clean(get, "GENDER").alias("GENDER"),
        replace_values(_clean(get, "RACE_1"), RACE_MERGE).cast("int").alias("RACE_1"),
        recode_sets(_clean(get, "EDUCATION"), EDUCATION_GROUPS).alias("EDUCATION"),
        recode_sets(_clean(get, "MARITAL_STATUS"), MARITAL_GROUPS).alias("MARITAL_STATUS"),
        recode_sets(_clean(get, "EMPLOYMENT"), EMPLOYMENT_GROUPS).alias("EMPLOYMENT"),
    ]


def demographic_codes(get: Get, names: Sequence[str]) -> list[Column]:
    """Demographic answers as given, sentinels nulled, named ``<name>_code``."""
    return [_clean(get, name).alias(f"{name}_code") for name in names]


def bilingual_column(get: Get) -> Column:
    """``BILINGUAL``: 0 only for a plain english answer and no other language.

    The language answer is lower-cased and stripped, typos are fixed, and
    ``'-999'`` is missing; the other-language answer is nulled when it says
    "no" in a word.  The answer is split at ``and``, commas and slashes; a
    second part (even an empty one) or another language makes the flag 1,
    and so does a missing answer.
    """
    lang = replace_values(normalize_text(get("LANGUAGE")), LANGUAGE_TYPOS)
    lang = F.when(lang != F.lit("-999"), lang)
    other = normalize_text(F.when(get("OTHER_LANGUAGE") != F.lit("-999"), get("OTHER_LANGUAGE")))
    other = null_if_matches(other, NO_OTHER_LANGUAGE)
    parts = split_multivalue(lang, LANGUAGE_SPLIT)
    first = replace_values(strip_text(F.get(parts, 0)), LANGUAGE_ALIASES)
    second = F.get(parts, 1)
    plain = (first == F.lit("english")) & second.isNull() & other.isNull()
    return F.when(F.coalesce(plain, F.lit(False)), F.lit(0)).otherwise(F.lit(1)).alias("BILINGUAL")


def total_columns(get: Get, items: Sequence[str], total: str) -> list[Column]:
    """Sum of sentinel-cleaned items, NULL counted as 0."""
    return [row_sum([_clean(get, c) for c in items]).cast("int").alias(total)]


def banded_total_columns(get: Get, items: Sequence[str], prefix: str, bands) -> list[Column]:
    total = row_sum([_clean(get, c) for c in items]).cast("int")
    return [total.alias(f"{prefix}_total"), band_values(total, bands).alias(f"{prefix}_severity")]


# -- table-level scoring -------------------------------------------------------


def _latest(df: DataFrame) -> DataFrame:
    return latest_per_key(normalize_headers(df))


def score_audit(df: DataFrame) -> DataFrame:
    """Latest alcohol-use screen per participant, scored."""
    latest = _latest(df)
    return latest.select(KEY, *audit_columns(F.col, item_columns(latest.schema)))


def prepare_health_history(df: DataFrame, sparse: Sequence[str]) -> DataFrame:
    """Latest health history per participant, cleaned and recoded.

    ``sparse`` lists the columns found over 70% missing in the table as read
    (see :func:`discreet.operators.clean.sparse_columns`).
    """
    latest = _latest(df)
    kept = health_history_kept(latest.schema, sparse)
    return latest.select(KEY, *health_history_columns(F.col, latest.schema, kept))


def score_dsm5(df: DataFrame) -> DataFrame:
    """Latest symptom questionnaire per participant as ten flags and smoking."""
    return _latest(df).select(KEY, *dsm5_columns(F.col))


def band_health_rating(df: DataFrame) -> DataFrame:
    """Latest health rating per participant, banded."""
    return _latest(df).select(KEY, *health_rating_columns(F.col))


def whodas_items(schema: StructType) -> list[str]:
    """The twelve disability items, taken by position (columns 1 to 12)."""
    return [f.name for f in schema.fields[1:13]]


def score_whodas(df: DataFrame) -> DataFrame:
    """Latest disability schedule per participant, banded mean score."""
    latest = _latest(df)
    return latest.select(KEY, *whodas_columns(F.col, whodas_items(latest.schema)))


def generalize_demographics(df: DataFrame) -> DataFrame:
    """Latest demographics per participant, coarsened."""
    return _latest(df).select(KEY, *demographics_columns(F.col))


def derive_bilingual(df: DataFrame) -> DataFrame:
    """Latest demographics per participant reduced to the bilingual flag."""
    return _latest(df).select(KEY, bilingual_column(F.col))


def score_ace(df: DataFrame) -> DataFrame:
    """Latest childhood-adversity checklist per participant as one total."""
    latest = _latest(df)
    return latest.select(KEY, *total_columns(F.col, item_columns(latest.schema), "ace_total"))


def score_bai(df: DataFrame) -> DataFrame:
    """Latest anxiety inventory per participant: total and severity band."""
    latest = _latest(df)
    return latest.select(KEY, *banded_total_columns(F.col, item_columns(latest.schema), "bai", BAI_BANDS))


def score_bdi(df: DataFrame) -> DataFrame:
    """Latest depression inventory per participant: total and severity band."""
    latest = _latest(df)
    return latest.select(KEY, *banded_total_columns(F.col, item_columns(latest.schema), "bdi", BDI_BANDS))

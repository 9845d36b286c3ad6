"""Masking jobs on the latest health ratings and on handedness.

Ratings are cleaned first (-999 and NaN become NULL).  The noise seed ``42``
used by these jobs is for tests and demonstrations only; a real release
needs a secret seed, or the noise can be recomputed and subtracted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet import functions
from discreet.operators import mask
from discreet.operators.clean import null_sentinels
from discreet.operators.dedup import KEY, latest_per_key
from discreet.operators.linkage import linkage_risk
from discreet.operators.profile import KIND_THRESHOLD
from discreet.operators.redact import redact_rare_words
from discreet.plans.instruments import HEALTH_RATING_COLUMNS
from discreet.session import job_dir
from discreet.sources.tables import read_table, write_table

DEMO_SEED = "42"
#: The name under which unmasked values are compared with masked ones.
UNMASKED = "none"

# Handedness spellings merged into one label each, in order.
HANDEDNESS_MERGES = [(("Right", "R"), "right"), (("left ", "Left", "left"), "left")]
# A chained merge history, to show how merges nest.
HANDEDNESS_CHAIN = [(("Right", "R"), "right (any form)"), (("right (any form)", "right"), "right-handed")]


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest health rating per participant, -999 and NaN as NULL."""
    hr = latest_per_key(read_table(spark, data_dir, "health_rating"))
    return null_sentinels(hr.select(KEY, *HEALTH_RATING_COLUMNS))


def round_to_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall health rounded to a multiple of 10, halves to even."""
    return mask.round_to_power(latest_ratings(spark, data_dir), "OVERALL_HEALTH", 1)


def laplace_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mental health plus reproducible Laplace(0, 1) noise keyed by participant."""
    return mask.add_laplace_noise(latest_ratings(spark, data_dir), "MENTAL_HEALTH", KEY, DEMO_SEED, step=1)


def gaussian_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medical health plus reproducible standard normal noise keyed by participant."""
    return mask.add_gaussian_noise(latest_ratings(spark, data_dir), "MEDICAL_HEALTH", KEY, DEMO_SEED, step=1)


def revert_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round and noise two ratings, round again, then revert overall health."""
    recipe = mask.MaskingRecipe(latest_ratings(spark, data_dir), key=KEY, seed=DEMO_SEED)
    recipe.round("OVERALL_HEALTH", 1).laplace("MENTAL_HEALTH").round("OVERALL_HEALTH", 2).revert("OVERALL_HEALTH")
    return recipe.apply()


def combine_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handedness spellings merged in two logged steps; the log is written."""
    base = read_table(spark, data_dir, "participants").select(KEY, "handedness")
    recipe = mask.MaskingRecipe(base, key=KEY)
    for values, label in HANDEDNESS_MERGES:
        recipe.combine("handedness", values, label)
    recipe.log(spark).write.mode("overwrite").json(f"{job_dir(spark, 'combine_categories')}/steps")
    return recipe.apply()


def merge_hierarchy_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-child edges of a chained handedness merge."""
    base = read_table(spark, data_dir, "participants").select(KEY, "handedness")
    recipe = mask.MaskingRecipe(base, key=KEY)
    for values, label in HANDEDNESS_CHAIN:
        recipe.combine("handedness", values, label)
    return mask.hierarchy_edges(recipe.apply(), "handedness", recipe.history("handedness"))


def masking_disclosure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a rounded or noised health rating still links to its participant by nearest value."""
    ratings = latest_ratings(spark, data_dir)

    def ways(column: str) -> list[Column]:
        x, key = F.col(column), F.col(KEY)
        masked = {
            UNMASKED: x,
            "round": mask.round_to_power_expr(x, 1),
            "laplace": x + functions.laplace_noise(DEMO_SEED, column, 1, key, 1.0),
            "gaussian": x + functions.gaussian_noise(DEMO_SEED, column, 1, key, 1.0),
        }
        return [
            F.struct(F.lit(column).alias("rating"), F.lit(m).alias("method"), x.alias("original"), v.alias("value"))
            for m, v in masked.items()
        ]

    masked = ratings.select(F.inline(F.array(*(way for column in HEALTH_RATING_COLUMNS for way in ways(column)))))
    return linkage_risk(masked, "rating", "method", UNMASKED, KIND_THRESHOLD)


def masking_recipe_apply(spark: SparkSession, data_dir: str, seed: str = DEMO_SEED) -> DataFrame:
    """A full recipe over ratings joined to demographics, written as a masked copy.

    Continuous ratings are rounded and noised, categorical demographic codes
    merged, and one rounding undone by a revert.  Give a secret ``seed`` for a
    copy that leaves the house: whoever knows it can subtract the noise.
    """
    ratings = latest_ratings(spark, data_dir)
    demo = latest_per_key(read_table(spark, data_dir, "demographics")).select(KEY, "EDUCATION", "EMPLOYMENT")
    base = ratings.join(demo, KEY, "full")
    recipe = mask.MaskingRecipe(base, key=KEY, seed=seed)
    (
        recipe.round("OVERALL_HEALTH", 1)
        .laplace("MENTAL_HEALTH")
        .gaussian("MEDICAL_HEALTH")
        .combine("EDUCATION", (1, 2, 3, 4), 1)
        .combine("EMPLOYMENT", (2, 3, 4), 2)
        .round("MEDICAL_HEALTH", 1)
        .revert("MEDICAL_HEALTH")
    )
    out = job_dir(spark, "masking_recipe")
    recipe.log(spark).write.mode("overwrite").json(f"{out}/steps")
    return write_table(recipe.apply(), f"{out}/masked")


def free_text_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every free-text answer without the words that fewer than 15 participants used."""
    questions = {"nimh_rv_clinhx_02": "health_history", "LANGUAGE": "demographics", "OTHER_LANGUAGE": "demographics"}
    answers = [
        read_table(spark, data_dir, table).select(KEY, F.lit(c).alias("question"), F.col(c).alias("text")).where("text != '-999'")
        for c, table in questions.items()
    ]
    return redact_rare_words(reduce(DataFrame.unionAll, answers), 15)

"""What a release gives away about people who were left out of it.

An attacker learns from the released rows how each value of each column goes
together with a yes/no attribute, and guesses that attribute for people whose
other answers they know.  The model is naive Bayes: its counts are one
aggregation over the release, and a guess adds up the evidence of a row's
values, so both steps run on tables of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discreet.functions import text_of
from discreet.operators.anonymize import STAR
from discreet.operators.clean import q


def _cells(df: DataFrame, keep: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per row and column, with the value as text; generalized values say nothing."""
    value = lambda c: F.nullif(text_of(F.col(q(c))), F.lit(STAR))
    cells = F.array(*(F.struct(F.lit(c).alias("column"), value(c).alias("value")) for c in columns))
    return df.select(*map(q, keep), F.inline(cells))


def evidence(released: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """``(column, value, weight)``: how much a value speaks for a ``target`` of 1, as a log ratio."""
    seen = _cells(released.where(F.col(q(target)).isNotNull()), [target], columns).where("value is not null")
    yes = F.col(q(target)) == 1
    counts = seen.groupBy("column", "value").agg(F.count_if(yes).alias("yes"), F.count_if(~yes).alias("no"))
    totals = counts.groupBy("column").agg(
        F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"), F.count("*").alias("kinds")
    )
    # One is added to every count, so that a value seen on one side only is no proof.
    share = lambda side: (F.col(side) + 1) / (F.col(f"all_{side}") + F.col("kinds"))
    return counts.join(totals, "column").select("column", "value", F.log(share("yes") / share("no")).alias("weight"))


def guess_left_out(released: DataFrame, left_out: DataFrame, key: str, target: str) -> DataFrame:
    """Guess a 0/1 attribute of rows that a release leaves out.

    Learns from ``released`` only.  Returns ``key``, ``actual`` and
    ``probability``, the belief that it is 1, for every row of ``left_out``
    that has the attribute.  Missing values and values that the release never
    shows say nothing.  Without released rows every guess is one half.
    """
    columns = [c for c in released.columns if c not in (key, target)]
    weights = evidence(released, target, columns)
    yes, no = (released.agg(F.count_if(F.col(q(target)) == v)).scalar() for v in (1, 0))
    asked = _cells(left_out.where(F.col(q(target)).isNotNull()), [key, target], columns)
    # Evidence meets the cells by value; the few distinct values are far fewer than the cells.
    found = asked.join(weights, ["column", "value"], "left").groupBy(q(key), q(target)).agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight")
    )
    odds = F.col("weight") + F.log((yes + 1) / (no + 1))
    return found.select(q(key), F.col(q(target)).cast("int").alias("actual"), (1 / (1 + F.exp(-odds))).alias("probability"))

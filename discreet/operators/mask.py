"""Masking: rounding, keyed noise, category merges, revert and merge graphs.

A :class:`MaskingRecipe` ties an ordered list of masking steps to one base
table.  Steps never mutate data; the masked table is one ``select`` over the
base whose column expressions compose that column's steps.  Reverting a
column removes its steps (and its merge history), so it comes back exactly
as it was, with no join and no copy of the original values.

Noise is derived from a hash of a secret seed, the column, the step number
and the row key, so a masked table does not depend on partitioning or row
order and can be recomputed exactly.  This is masking, not differential
privacy: the scale is fixed and no sensitivity bound is applied, and anyone
who knows the seed can subtract the noise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet.functions import gaussian_noise, laplace_noise
from discreet.operators.clean import q

ROUND_EXPONENTS = range(1, 7)


def round_to_power_expr(c: Column, exponent: int) -> Column:
    """Nearest multiple of ``10 ** exponent``, exact halves to the even multiple."""
    if exponent not in ROUND_EXPONENTS:
        raise ValueError("exponent must be between 1 and 6")
    f = float(10**exponent)
    return F.bround(c / F.lit(f), 0) * F.lit(f)


def round_to_power(df: DataFrame, column: str, exponent: int) -> DataFrame:
    """Round one column to a multiple of ``10 ** exponent`` (half to even)."""
    return df.withColumn(column, round_to_power_expr(F.col(q(column)), exponent))


def add_laplace_noise(df: DataFrame, column: str, key: str, seed: str, step: int = 1, scale: float = 1.0) -> DataFrame:
    """Add reproducible Laplace(0, ``scale``) noise per row; NULL stays NULL."""
    return df.withColumn(column, F.col(q(column)) + laplace_noise(seed, column, step, F.col(q(key)), scale))


def add_gaussian_noise(df: DataFrame, column: str, key: str, seed: str, step: int = 1, sigma: float = 1.0) -> DataFrame:
    """Add reproducible Normal(0, ``sigma``) noise per row; NULL stays NULL."""
    return df.withColumn(column, F.col(q(column)) + gaussian_noise(seed, column, step, F.col(q(key)), sigma))


def combine_expr(c: Column, values: Sequence[object], label: object) -> Column:
    """Whole-value merge: exact matches of ``values`` become ``label``."""
    return F.when(c.isin(list(values)), F.lit(label)).otherwise(c)


@dataclass(frozen=True)
class Step:
    """One masking step: ``kind`` is round, laplace, gaussian or combine."""

    number: int
    kind: str
    column: str
    exponent: int | None = None
    scale: float = 1.0
    values: tuple = ()
    label: object = None


@dataclass
class MaskingRecipe:
    """An ordered chain of masking steps over one base table.

    ``key`` identifies rows for noise; ``seed`` is the secret noise seed and
    has no default.  Only continuous columns should be rounded or noised and
    only categorical ones merged (see
    :func:`discreet.operators.profile.classify_columns`); the recipe checks
    types, not cardinality.
    """

    base: DataFrame
    key: str
    seed: str | None = None
    steps: list[Step] = field(default_factory=list)
    _counter: int = 0

    def _add(self, **kw) -> "MaskingRecipe":
        if kw["column"] not in self.base.columns:
            raise ValueError(f"no column {kw['column']!r}")
        self._counter += 1
        self.steps.append(Step(number=self._counter, **kw))
        return self

    def round(self, column: str, exponent: int) -> "MaskingRecipe":
        if exponent not in ROUND_EXPONENTS:
            raise ValueError("exponent must be between 1 and 6")
        return self._add(kind="round", column=column, exponent=exponent)

    def laplace(self, column: str, scale: float = 1.0) -> "MaskingRecipe":
        if self.seed is None:
            raise ValueError("noise needs a secret seed")
        return self._add(kind="laplace", column=column, scale=scale)

    def gaussian(self, column: str, sigma: float = 1.0) -> "MaskingRecipe":
        if self.seed is None:
            raise ValueError("noise needs a secret seed")
        return self._add(kind="gaussian", column=column, scale=sigma)

    def combine(self, column: str, values: Sequence[object], label: object) -> "MaskingRecipe":
        if len(values) < 2:
            raise ValueError("select at least two values to combine")
        return self._add(kind="combine", column=column, values=tuple(values), label=label)

    def revert(self, column: str) -> "MaskingRecipe":
        """Restore ``column`` to its value before its first change and clear
        its history; other columns keep their steps."""
        self.steps = [s for s in self.steps if s.column != column]
        return self

    def history(self, column: str) -> list[tuple[tuple, object]]:
        """The merge history of a column: ``[(values, label), ...]`` in order."""
        return [(s.values, s.label) for s in self.steps if s.column == column and s.kind == "combine"]

    def log(self, spark: SparkSession) -> DataFrame:
        """The steps as a table ``(step, kind, column, exponent, scale, values, label)``."""
        rows = [
            (s.number, s.kind, s.column, s.exponent, float(s.scale), [str(v) for v in s.values] or None,
             None if s.label is None else str(s.label))
            for s in self.steps
        ]
        return spark.createDataFrame(
            rows,
            "step int, kind string, column string, exponent int, scale double, values array<string>, label string",
        )

    def column_expr(self, column: str) -> Column:
        """The column's steps composed; noise is keyed by the step's position
        in that column's history (1 for its first step), so the same step
        gives the same noise whatever other columns went through."""
        x = F.col(q(column))
        position = 0
        for s in self.steps:
            if s.column != column:
                continue
            position += 1
            if s.kind == "round":
                x = round_to_power_expr(x, s.exponent)
            elif s.kind == "laplace":
                x = x + laplace_noise(self.seed, column, position, F.col(q(self.key)), s.scale)
            elif s.kind == "gaussian":
                x = x + gaussian_noise(self.seed, column, position, F.col(q(self.key)), s.scale)
            elif s.kind == "combine":
                x = combine_expr(x, s.values, s.label)
        return x

    def apply(self) -> DataFrame:
        """The masked table: one projection over the base table."""
        touched = {s.column for s in self.steps}
        return self.base.select(
            [self.column_expr(c).alias(c) if c in touched else F.col(q(c)) for c in self.base.columns]
        )


def hierarchy_edges(df: DataFrame, column: str, history: Sequence[tuple[Sequence[object], object]]) -> DataFrame:
    """Distinct ``(parent, child)`` edges describing a column's merges.

    From the column to each merge label, from each label to each value it
    merged, and from the column to each distinct non-null value the column
    now holds.  ``df`` is the table after the merges.
    """
    spark = df.sparkSession
    merged = [(column, str(label)) for _, label in history]
    merged += [(str(label), str(v)) for values, label in history for v in values if v is not None]
    steps = spark.createDataFrame(merged, "parent string, child string")
    current = (
        df.select(F.col(q(column)).cast("string").alias("child"))
        .filter(F.col("child").isNotNull())
        .distinct()
        .select(F.lit(column).alias("parent"), "child")
    )
    return steps.unionByName(current).distinct()


def combine_values(df: DataFrame, column: str, values: Sequence[object], label: object) -> DataFrame:
    """Merge two or more categories of ``column`` under ``label`` (exact matches).

    For a logged chain of merges that can be reverted, use
    :class:`MaskingRecipe`.
    """
    if len(values) < 2:
        raise ValueError("select at least two values to combine")
    return df.withColumn(column, combine_expr(F.col(q(column)), values, label))

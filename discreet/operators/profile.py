"""Column profiling: missingness, cardinality, kinds, encodings, correlation.

Wide-table profiles are one aggregation whose result has one value per
column, unpivoted to one row per column afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType

from discreet.operators.clean import q
from discreet.session import cut_lineage

# A column with more distinct values than this counts as continuous.
KIND_THRESHOLD = 25


def _missing(c: str, dtype) -> F.Column:
    x = F.col(q(c))
    cond = x.isNull()
    if isinstance(dtype, FractionalType):
        cond = cond | F.isnan(x)
    return cond


def _long(wide: DataFrame, names: Sequence[str], value: str, prefix: str = "c") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"{prefix}{i}").alias(value)) for i, n in enumerate(names)])
    return wide.select(F.explode(pairs).alias("x")).select("x.*")


def has_missing(df: DataFrame) -> DataFrame:
    """One row: whether any cell (NULL or NaN) is missing."""
    any_cell = None
    for f in df.schema.fields:
        t = _missing(f.name, f.dataType)
        any_cell = t if any_cell is None else any_cell | t
    return df.agg(F.coalesce(F.bool_or(any_cell), F.lit(False)).alias("has_missing"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Percentage of missing (NULL or NaN) cells per column."""
    fields = df.schema.fields
    wide = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(_missing(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    pct = wide.select(
        *[(F.lit(100.0) * F.col(f"c{i}") / F.col("_rows")).alias(f"c{i}") for i in range(len(fields))]
    )
    return _long(pct, [f.name for f in fields], "missing_pct")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-NULL value, most frequent first: ``(value, count)``."""
    return (
        df.filter(F.col(q(column)).isNotNull())
        .groupBy(F.col(q(column)).alias("value"))
        .agg(F.count("*").alias("count"))
        .orderBy(F.desc("count"), "value")
    )


def column_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL values per column: ``(column_name, distinct_values)``."""
    columns = list(df.columns if columns is None else columns)
    wide = df.agg(*[F.count_distinct(q(c)).cast("long").alias(f"c{i}") for i, c in enumerate(columns)])
    return _long(wide, columns, "distinct_values")


def classify_columns(
    df: DataFrame, threshold: int = KIND_THRESHOLD, overrides: dict[str, str] | None = None
) -> DataFrame:
    """Cardinality and kind per column: ``Continuous`` above ``threshold``."""
    card = column_cardinality(df).withColumnRenamed("distinct_values", "cardinality")
    kind = F.when(F.col("cardinality") > threshold, F.lit("Continuous")).otherwise(F.lit("Categorical"))
    for name, forced in (overrides or {}).items():
        kind = F.when(F.col("column_name") == F.lit(name), F.lit(forced)).otherwise(kind)
    return card.select("column_name", "cardinality", kind.alias("kind"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The non-NULL domain of a column, exactly as stored: ``(value)``."""
    return df.select(F.col(q(column)).alias("value")).filter(F.col("value").isNotNull()).distinct()


def _sketch_input(c: str, dtype) -> F.Column:
    """A value the DataSketches HLL aggregate accepts (int, bigint or text)."""
    x = F.col(q(c))
    return x if dtype.typeName() in ("integer", "long", "string") else x.cast("string")


def approx_cardinality(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column: ``(column_name, approx_distinct)``.

    One pass builds a DataSketches HLL sketch per column (``2 ** lg_config_k``
    registers; relative error about 0.8% at 14).  Small domains stay in the
    sketch's coupon mode, which counts them exactly.
    """
    fields = df.schema.fields
    wide = df.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(f.name, f.dataType), lg_config_k)).cast("double").alias(f"c{i}")
            for i, f in enumerate(fields)
        ]
    )
    estimates = wide.select(*[F.coalesce(f"c{i}", F.lit(0.0)).alias(f"c{i}") for i in range(len(fields))])
    return _long(estimates, [f.name for f in fields], "approx_distinct")


def approx_distinct_tuples(df: DataFrame, columns: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct tuples (NULL a value) without grouping: ``(rows, approx_classes)``.

    Each tuple is hashed to 64 bits together with its NULL flags (so
    ``(NULL, 1)`` and ``(1, NULL)`` differ) and fed to one HLL sketch.
    """
    parts = []
    for c in columns:
        parts += [F.col(q(c)), F.col(q(c)).isNull()]
    return df.agg(
        F.count("*").cast("long").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*parts), lg_config_k)).cast("double").alias("approx_classes"),
    )


def label_encode_mapping(df: DataFrame, columns: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Codes by first appearance: ``(column_name, value, code)``.

    Rows are ordered by ``order_by``; a value's code is the rank of its first
    row among the first rows of all values of that column, from 0.  NULL
    gets a code too.  Values whose first rows have equal orders go by value.

    One aggregation finds each value's first row.  The values are then sorted
    over range partitions, and a value's rank is its place in its partition
    plus the number of values in those before, so a column with many values is
    ranked by many tasks.
    """
    order = F.struct(*[F.col(q(c)) for c in order_by])
    stacked = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(q(c)).cast("string").alias("value"), order.alias("o")) for c in columns]
            )
        ).alias("x")
    ).select("x.*")
    first = stacked.groupBy("column_name", "value").agg(F.min("o").alias("first"))
    ranged = first.repartitionByRange("column_name", "first", "value").withColumn("part", F.spark_partition_id())
    ranged = cut_lineage(ranged)  # the counts below must be those of the same partitions
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("column_name", "part").agg(F.count("*").alias("n")).select(
        "column_name", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("column_name", "part").orderBy("first", "value"))
    ranked = ranged.select("column_name", "part", "value", place.alias("place"))
    code = (F.col("offset") + F.col("place") - 1).cast("int").alias("code")
    return ranked.join(offsets, ["column_name", "part"]).select("column_name", "value", code)


def label_encode(df: DataFrame, columns: Sequence[str], order_by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Replace text columns by first-appearance codes; returns (table, mapping).

    The mapping has one row per distinct value.  It is stored once, and each
    column is joined null-safely to its part of it, so the table itself is
    scanned twice, however many columns are encoded.
    """
    mapping = cut_lineage(label_encode_mapping(df, columns, order_by))
    out = df
    for c in columns:
        m = mapping.filter(F.col("column_name") == F.lit(c)).select(F.col("value").alias("_v"), F.col("code").alias("_code"))
        j = out.join(m, out[q(c)].cast("string").eqNullSafe(F.col("_v")), "left")
        out = j.select([F.col("_code").alias(x) if x == c else F.col(q(x)) for x in out.columns])
    return out, mapping


def _gram_schema() -> str:
    return "col_a string, col_b string, n double, sx double, sy double, sxx double, syy double, sxy double"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns, pairwise complete.

    Each partition computes, with NumPy matrix products, the sums needed for
    every pair over the rows where both are present (count, sums, sums of
    squares and cross products); one aggregation adds the partitions'
    matrices.  The work per partition is linear in its rows and quadratic in
    the column count, and only column-pair sums are shuffled.  ``r`` is NULL
    with fewer than two complete rows or a constant column on them.
    """
    cols = list(columns)
    k = len(cols)
    names = np.array(cols, dtype=object)

    def partial(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.nan_to_num(x, nan=0.0)
            sums = (m.T @ m, x0.T @ m, m.T @ x0, (x0 * x0).T @ m, m.T @ (x0 * x0), x0.T @ x0)
            acc = sums if acc is None else tuple(a + b for a, b in zip(acc, sums))
        if acc is None:
            return
        n, sx, sy, sxx, syy, sxy = acc
        yield pd.DataFrame(
            {
                "col_a": np.repeat(names, k),
                "col_b": np.tile(names, k),
                "n": n.ravel(),
                "sx": sx.ravel(),
                "sy": sy.ravel(),
                "sxx": sxx.ravel(),
                "syy": syy.ravel(),
                "sxy": sxy.ravel(),
            }
        )

    numeric = df.select([F.col(q(c)).cast("double").alias(c) for c in cols])
    sums = numeric.mapInPandas(partial, _gram_schema()).groupBy("col_a", "col_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    )
    vx = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    cov = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    # Clamp rounding overshoot inside the defined branch: greatest/least skip NULLs.
    clamped = F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0))
    r = F.when((F.col("n") >= 2) & (vx > 0) & (vy > 0), clamped)
    return sums.select("col_a", "col_b", r.alias("r"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (planned as a top-k, not a sort)."""
    return df.orderBy(*[F.col(q(c)).asc_nulls_first() for c in order_by]).limit(n)


def sort_results(df: DataFrame, by: Sequence[str], descending: bool = False, tie_breaker: Sequence[str] = ()) -> DataFrame:
    """Sort a result table, with explicit tie-breakers for a stable order."""
    keys = [F.desc(q(c)) if descending else F.asc(q(c)) for c in by]
    return df.orderBy(*keys, *[F.asc(q(c)) for c in tie_breaker])

"""Projections and cleaning: headers, column selection, sentinels, sparsity.

Operators that must look at the data to decide the output schema (the
sparse-column drop) run one aggregation whose result has one value per
column, never per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StringType

from discreet.functions import null_sentinel


def q(name: str) -> str:
    """Back-quote a column name so that commas, spaces and dots are literal."""
    return "`" + name.replace("`", "``") + "`"


def first_alias(name: str, strip: bool = True, lower: bool = False) -> str:
    """The text before the first comma of an alias-list header."""
    out = name.split(",", 1)[0]
    if strip:
        out = out.strip()
    if lower:
        out = out.lower()
    return out


def header_mapping(
    names: Sequence[str], first: bool = True, strip: bool = True, lower: bool = False
) -> list[tuple[int, str, str]]:
    """``(position, source_name, name)`` for each header, refusing collisions.

    Two headers that would get the same name, compared without regard to
    case, raise ``ValueError`` instead of silently shadowing a column.
    """
    out = []
    seen: dict[str, str] = {}
    for i, src in enumerate(names):
        new = first_alias(src, strip=strip, lower=lower) if first else (src.strip() if strip else src)
        if lower and not first:
            new = new.lower()
        key = new.lower()
        if key in seen:
            raise ValueError(f"headers {seen[key]!r} and {src!r} would both become {new!r}")
        seen[key] = src
        out.append((i, src, new))
    return out


def normalize_headers(df: DataFrame, first: bool = True, strip: bool = True, lower: bool = False) -> DataFrame:
    """Rename alias-list headers to single names (see :func:`header_mapping`)."""
    mapping = header_mapping(df.columns, first=first, strip=strip, lower=lower)
    return df.toDF(*[new for _, _, new in mapping])


def header_report(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """The header mapping as a table ``(position, source_name, name)``."""
    return spark.createDataFrame(
        header_mapping(names), "position int, source_name string, name string"
    )


def lower_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name (refusing collisions)."""
    return normalize_headers(df, first=False, strip=False, lower=True)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def select_columns(
    df: DataFrame,
    names: Iterable[str] = (),
    prefixes: Iterable[str] = (),
    positions: Iterable[int] = (),
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Project by name, prefix or position, minus ``exclude``; file order kept."""
    names, prefixes, positions, exclude = set(names), tuple(prefixes), set(positions), set(exclude)
    keep = [
        c
        for i, c in enumerate(df.columns)
        if (c in names or (prefixes and c.startswith(prefixes)) or i in positions or not (names or prefixes or positions))
        and c not in exclude
    ]
    return df.select([q(c) for c in keep])


def drop_columns(df: DataFrame, names: Iterable[str] = (), positions: Iterable[int] = ()) -> DataFrame:
    """Drop columns by name or position; an absent name is an error."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns: {missing}")
    gone = set(names) | {df.columns[i] for i in positions}
    return df.select([q(c) for c in df.columns if c not in gone])


def reorder_columns(df: DataFrame, key: str, qi: Sequence[str]) -> DataFrame:
    """Key first, then the quasi-identifiers, then the rest in table order."""
    front = [key, *qi]
    return df.select([q(c) for c in front + [c for c in df.columns if c not in front]])


def null_sentinels(df: DataFrame, sentinel: int = -999, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn the sentinel code (number or text) and NaN into NULL."""
    cols = set(df.columns if columns is None else columns)
    return df.select(
        [
            null_sentinel(F.col(q(f.name)), f.dataType, sentinel).alias(f.name) if f.name in cols else F.col(q(f.name))
            for f in df.schema.fields
        ]
    )


def missing_cell(c: str, dtype, sentinel: int | None = -999):
    """Boolean column: the cell is NULL, NaN or (optionally) the sentinel."""
    x = F.col(q(c))
    cond = x.isNull()
    if isinstance(dtype, FractionalType):
        cond = cond | F.isnan(x)
    if sentinel is not None:
        if isinstance(dtype, NumericType):
            cond = cond | (x == F.lit(sentinel))
        elif isinstance(dtype, StringType):
            cond = cond | (x == F.lit(str(sentinel)))
    return F.coalesce(cond, F.lit(False))


def sparse_column_report(
    df: DataFrame, max_pct: float = 70.0, exclude: Sequence[str] = (), sentinel: int | None = -999
) -> DataFrame:
    """Percentage of missing cells per column and whether it exceeds ``max_pct``.

    A cell is missing if it is NULL, NaN or the sentinel.  One aggregation
    computes every column, and the one-row result is unpivoted to
    ``(column_name, missing_pct, dropped)``; ``dropped`` is strictly greater.
    """
    cols = [f for f in df.schema.fields if f.name not in set(exclude)]
    wide = df.agg(
        *[
            (F.lit(100.0) * F.avg(missing_cell(f.name, f.dataType, sentinel).cast("double"))).alias(f"c{i}")
            for i, f in enumerate(cols)
        ]
    )
    names = F.array(*[F.lit(f.name) for f in cols])
    pcts = F.array(*[F.coalesce(F.col(f"c{i}"), F.lit(0.0)) for i in range(len(cols))])
    long = wide.select(F.explode(F.arrays_zip(names.alias("column_name"), pcts.alias("missing_pct"))).alias("z"))
    return long.select(
        F.col("z.column_name").alias("column_name"),
        F.col("z.missing_pct").alias("missing_pct"),
        (F.col("z.missing_pct") > F.lit(max_pct)).alias("dropped"),
    )


def sparse_columns(df: DataFrame, max_pct: float = 70.0, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the columns :func:`sparse_column_report` marks dropped (eager)."""
    rows = sparse_column_report(df, max_pct, exclude).filter("dropped").select("column_name").collect()
    return [r[0] for r in rows]


def drop_sparse_columns(df: DataFrame, max_pct: float = 70.0, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the columns that are strictly more than ``max_pct`` percent missing.

    Columns in ``keep`` are required downstream: if one of them is sparse,
    the call raises instead of silently dropping it.
    """
    sparse = sparse_columns(df, max_pct)
    needed = [c for c in sparse if c in set(keep)]
    if needed:
        raise ValueError(f"required columns are over {max_pct}% missing: {needed}")
    return drop_columns(df, sparse)


def stringify(df: DataFrame, columns: Sequence[str], null_token: str | None = None) -> DataFrame:
    """Cast columns to text; with ``null_token``, missing (NULL or NaN) becomes that text."""
    cols = set(columns)
    out = []
    for c in df.columns:
        if c in cols:
            x = F.when(~missing_cell(c, df.schema[c].dataType, None), F.col(q(c)).cast("string"))
            if null_token is not None:
                x = F.coalesce(x, F.lit(null_token))
            out.append(x.alias(c))
        else:
            out.append(F.col(q(c)))
    return df.select(out)

"""Delimited text files (CSV and TSV) with pandas-compatible missing values.

Spark's CSV reader accepts a single ``nullValue``.  Survey exports mark
missing cells with many tokens (``NA``, ``n/a``, ``#N/A`` ...), and a single
stray ``NA`` would make schema inference read a numeric column as text.  So
files are read as text, the tokens are nulled, and types are inferred in one
aggregation of ``try_cast`` checks before the columns are cast.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Columns for the first field that a row has beyond the header, and for the text of a row.
SURPLUS, WHOLE = "_surplus", "_whole_row"

# The strings that pandas.read_csv treats as missing by default (pandas 2.x),
# plus the empty string.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _null_tokens(df: DataFrame) -> DataFrame:
    return df.select(
        [F.when(~F.col(f"`{c}`").isin(list(NA_TOKENS)), F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


#: A decimal number, or the words that stand for infinite values.
NUMBER = r"(?i)^\s*[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|inf(inity)?)\s*$"


def infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns to int, bigint or double where every value allows it.

    One aggregation over the data checks all columns at once; its result is
    one row of booleans, three per column.
    """
    checks = []
    for c in df.columns:
        x = F.col(f"`{c}`")
        for t in ("int", "bigint", "double"):
            # A cast also takes codes such as 1D or 2f for numbers; the text itself must be one.
            number = x.try_cast(t).isNotNull() & x.rlike(NUMBER)
            checks.append(F.bool_and(x.isNull() | number).alias(f"{t}|{c}"))
    row = df.agg(*checks).first()
    out = []
    for c in df.columns:
        x = F.col(f"`{c}`")
        for t in ("int", "bigint", "double"):
            if row[f"{t}|{c}"] is True and df.schema[c].dataType.simpleString() == "string":
                out.append(x.cast(t).alias(c))
                break
        else:
            out.append(x)
    return df.select(out)


def scan_delimited(
    spark: SparkSession,
    path: str,
    sep: str | None = None,
    schema: StructType | None = None,
    strict: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a delimited file with a header.

    The separator is a tab for ``.tsv`` files and a comma otherwise (the
    extension is matched ignoring case).  With ``strict``, only ``.csv`` and
    ``.tsv`` (lower case) are accepted.  Header names keep their text; use
    :func:`discreet.operators.clean.normalize_headers` to strip or shorten
    them.  With a ``schema``, values are cast to it after nulling the NA
    tokens; without one, types are inferred (an eager aggregation).

    A row with fewer fields than the header is filled up with nulls.  One with
    more fields is an error, since nobody can tell which are its own; see
    :func:`split_lines` for files with such rows.  Quoted values may hold line
    breaks only with ``multi_line``, which reads each file in one task; without
    it such a value is an error.
    """
    lower = path.lower()
    if strict and not (path.endswith(".csv") or path.endswith(".tsv")):
        raise ValueError(f"unsupported file type: {path}")
    if sep is None:
        sep = "\t" if lower.endswith(".tsv") else ","
    reader = spark.read.options(header=True, sep=sep, quote='"', escape='"', mode="PERMISSIVE", multiLine=multi_line)
    names = reader.csv(path).columns
    # One column more than the header takes what a too long row has left over, and
    # the last one holds the text of all rows that don't fill that column.
    fields = StructType([StructField(c, StringType()) for c in (*names, SURPLUS, WHOLE)])
    raw = reader.schema(fields).options(nullValue="\0", columnNameOfCorruptRecord=WHOLE).csv(path)
    quotes = F.length(WHOLE) - F.length(F.replace(WHOLE, F.lit('"'), F.lit("")))
    error = lambda text: F.raise_error(F.concat(F.lit(f"{path}: {text}; the row starts with "), F.col(f"`{names[0]}`"))).cast("boolean")
    fits = F.when(F.col(SURPLUS).isNotNull(), error("a row has more fields than the header")).when(
        F.lit(not multi_line) & (quotes % 2 != 0), error("a quoted value holds a line break, which needs multi_line")
    )
    df = _null_tokens(raw.where(fits.otherwise(True)).drop(SURPLUS, WHOLE))
    if schema is not None:
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"columns missing from {path}: {missing}")
        return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    return infer_types(df)


def split_lines(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Read unquoted delimited text, and set aside the lines that don't fit.

    A line fits if it has as many fields as ``schema``.  Quotes and
    backslashes are ordinary characters.  Returns the fitting lines as a typed
    table (empty fields and values that are not of their type as NULL), and
    the other lines as ``(line, fields)``, whole and with their number of
    fields.  Lines that equal the header are headers; every part file may have
    one.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != sep.join(schema.names))
    fields = (F.length("value") - F.length(F.replace("value", F.lit(sep), F.lit("")))) / len(sep) + 1
    counted = lines.select(F.col("value").alias("line"), fields.cast("int").alias("fields"))
    parts = F.split("line", re.escape(sep))
    typed = [
        F.nullif(parts[i], F.lit("")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)
    ]
    fit = F.col("fields") == len(schema)
    return counted.where(fit).select(*typed), counted.where(~fit)


def scan_tsv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a tab-separated file with a header (see :func:`scan_delimited`)."""
    return scan_delimited(spark, path, sep="\t", schema=schema)


def scan_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read only the named columns, in file order; a missing name is an error."""
    df = scan_delimited(spark, path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")
    return df.select([f"`{c}`" for c in df.columns if c in columns])


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = True) -> None:
    """Write ``df`` as delimited text (one file set under ``path``).

    Quotes inside a value are doubled, as :func:`scan_delimited` reads them.
    """
    df.write.mode("overwrite").option("sep", sep).option("header", header).option("escape", '"').csv(path)

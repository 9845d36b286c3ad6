"""Parquet tables addressed by a data folder and a table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table.  Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back.

    Reading the written copy cuts the lineage, so later steps start from the
    stored table instead of recomputing the plan that made it.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)

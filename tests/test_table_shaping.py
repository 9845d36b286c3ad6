"""Choosing, renaming and converting columns, on small tables made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from discreet.functions import indicator
from discreet.operators import clean
from discreet.operators.profile import sort_results
from discreet.sources.delimited import scan_columns, scan_tsv


@pytest.fixture(scope="module")
def table(spark):
    rows = [(1, "x", 1.5, None), (2, None, math.nan, None), (3, "y", None, "z"), (4, "y", 2.0, None)]
    return spark.createDataFrame(rows, "id int, `a.b` string, a_size double, rare string")


def test_columns_are_chosen_by_name_prefix_and_position(table):
    assert clean.select_columns(table, ["id"], prefixes=["a"], exclude=["a_size"]).columns == ["id", "a.b"]
    assert clean.select_columns(table, positions=[3, 0]).columns == ["id", "rare"]
    assert clean.select_columns(table, exclude=["id"]).columns == ["a.b", "a_size", "rare"]
    assert clean.drop_columns(table, ["a.b"], positions=[0]).columns == ["a_size", "rare"]
    with pytest.raises(ValueError, match="absent"):
        clean.drop_columns(table, ["other"])


def test_columns_are_renamed_and_reordered(table):
    assert clean.rename_columns(table, {"a.b": "b", "other": "c"}).columns == ["id", "b", "a_size", "rare"]
    assert clean.reorder_columns(table, "a_size", ["rare"]).columns == ["a_size", "rare", "id", "a.b"]


def test_sparse_columns_are_dropped_unless_required(table):
    assert clean.drop_sparse_columns(table, 70).columns == ["id", "a.b", "a_size"]
    assert clean.drop_sparse_columns(table, 75).columns == table.columns
    with pytest.raises(ValueError, match="rare"):
        clean.drop_sparse_columns(table, 70, keep=["rare"])


def test_missing_values_become_the_token(table):
    got = clean.stringify(table, ["a.b", "a_size"], "?").collect()
    assert [tuple(r)[:3] for r in got] == [(1, "x", "1.5"), (2, "?", "?"), (3, "y", "?"), (4, "y", "2.0")]
    assert [r["a_size"] for r in clean.stringify(table, ["a_size"]).collect()] == ["1.5", None, None, "2.0"]


def test_flags_and_order(table):
    flags = table.select(indicator(F.col("`a.b`") == "y").alias("f"), indicator(F.col("rare") == "z", 9).alias("g"))
    assert [tuple(r) for r in flags.collect()] == [(0, 9), (0, 9), (1, 1), (1, 9)]
    assert [r["id"] for r in sort_results(table, ["a.b"], descending=True, tie_breaker=["id"]).collect()] == [3, 4, 1, 2]


def test_delimited_files_by_tab_and_by_column(spark, tmp_path):
    (tmp_path / "t.txt").write_text("id\tname\n1\ta,b\n2\t\n")
    assert [tuple(r) for r in scan_tsv(spark, str(tmp_path / "t.txt")).collect()] == [(1, "a,b"), (2, None)]
    (tmp_path / "t.csv").write_text("id,name,size\n1,a,2\n")
    assert scan_columns(spark, str(tmp_path / "t.csv"), ["size", "id"]).columns == ["id", "size"]
    with pytest.raises(ValueError, match="missing"):
        scan_columns(spark, str(tmp_path / "t.csv"), ["other"])

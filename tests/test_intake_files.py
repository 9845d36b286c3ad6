"""Intake of tables and files as they are really stored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from discreet.plans import questionnaires, streams
from discreet.sources.delimited import scan_delimited, split_lines
from discreet.sources.tables import read_table
from discreet.streaming.upsert import read_stream


def test_streams_read_a_folder_of_part_files(spark, sf001, tmp_path):
    for name in ("mental_health", "demographics"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    streamed = streams.submission_stream_upsert(spark, str(tmp_path))
    batch = questionnaires.latest_submission_upsert(spark, str(tmp_path))
    assert streamed.count() == batch.count() > 0
    assert read_stream(spark, str(tmp_path), "demographics").isStreaming
    assert streams.uniques_stream_monitor(spark, str(tmp_path)).count() > 0


def test_codes_short_rows_and_quoted_line_breaks(spark, tmp_path):
    # Made up for the test: letter codes that a cast would take for numbers.
    (tmp_path / "a.csv").write_text('code,age,note\n1D,31,"two\nlines"\n2F,40\n7d,1.5,x\n')
    df = scan_delimited(spark, str(tmp_path / "a.csv"), multi_line=True)
    assert dict(df.dtypes) == {"code": "string", "age": "double", "note": "string"}
    assert [tuple(r) for r in df.orderBy("code").collect()] == [("1D", 31.0, "two\nlines"), ("2F", 40.0, None), ("7d", 1.5, "x")]


@pytest.mark.parametrize(("row", "error"), [("7,8,9,10", "more fields"), ('7,"two\nlines",9', "line break")])
def test_rows_that_would_be_cut_are_errors(spark, tmp_path, row, error):
    (tmp_path / "a.csv").write_text(f"a,b,c\n1,2,3\n{row}\n")
    with pytest.raises(Exception, match=error):
        scan_delimited(spark, str(tmp_path / "a.csv")).collect()


def test_lines_that_do_not_fit_are_kept_whole(spark, tmp_path):
    rows = ["1,x", " 2,y,z ", "3", "", '4,"q', "5,", "six,\\"]
    (tmp_path / "a.csv").write_text("\n".join(["n,text", *rows]) + "\n")
    schema = StructType().add("n", "integer").add("text", "string")
    fitting, others = split_lines(spark, str(tmp_path / "a.csv"), schema)
    assert {tuple(r) for r in others.collect()} == {(" 2,y,z ", 3), ("3", 1), ("", 1)}
    assert {tuple(r) for r in fitting.collect()} == {(1, "x"), (4, '"q'), (5, None), (None, "\\")}


def test_clean_intake_rows_keep_their_columns(spark, sf001):
    bad = questionnaires.intake_quarantine(spark, sf001)
    folder = bad.inputFiles()[0].split("/quarantine/")[0]
    rows = read_table(spark, sf001, "ace")
    clean = spark.read.parquet(f"{folder}/clean/ace")
    assert clean.columns == rows.columns
    assert clean.count() + bad.where(F.col("source_table") == "ace").count() == rows.count()

"""Streams stopped and restarted from their checkpoint equal the batch result."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from discreet.operators import risk
from discreet.operators.dedup import latest_per_key
from discreet.plans.instruments import demographics_columns, generalize_demographics
from discreet.streaming.monitor import latest_summary, start_monitor
from discreet.streaming.upsert import read_current, read_stream, stream_latest

PARTS = 4


def _split(spark, src_dir: str, table: str, out_dir: str, parts: range) -> None:
    """Write slices of a table, in stored row order, as numbered files (test input)."""
    whole = pq.read_table(f"{src_dir}/{table}.parquet")
    n = whole.num_rows
    for p in parts:
        lo, hi = p * n // PARTS, (p + 1) * n // PARTS
        pq.write_table(whole.slice(lo, hi - lo), f"{out_dir}/part{p}-{table}.parquet")


def test_upsert_stream_survives_restart(spark, odd):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _split(spark, odd, "mental_health", src, range(0, 2))
    schema = spark.read.parquet(f"{odd}/mental_health.parquet").schema
    stream = lambda: (
        spark.readStream.schema(schema).option("pathGlobFilter", "*-mental_health.parquet").option("maxFilesPerTrigger", 1).parquet(src)
    )
    stream_latest(stream(), f"{out}/target", f"{out}/ckpt").awaitTermination()
    _split(spark, odd, "mental_health", src, range(2, PARTS))
    stream_latest(stream(), f"{out}/target", f"{out}/ckpt").awaitTermination()
    stream_latest(stream(), f"{out}/target", f"{out}/ckpt").awaitTermination()
    got = read_current(spark, f"{out}/target")
    expected = latest_per_key(spark.read.parquet(f"{odd}/mental_health.parquet"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def _monitor(spark, data_dir: str, restart_after: int | None) -> tuple:
    src = tempfile.mkdtemp(prefix="monitor-src-")
    out = tempfile.mkdtemp(prefix="monitor-out-")
    schema = spark.read.parquet(f"{data_dir}/demographics.parquet").schema
    stream = lambda: (
        spark.readStream.schema(schema).option("pathGlobFilter", "*-demographics.parquet").option("maxFilesPerTrigger", 1).parquet(src)
    )
    cut = restart_after if restart_after is not None else PARTS
    _split(spark, data_dir, "demographics", src, range(0, cut))
    start_monitor(spark, stream(), demographics_columns(F.col), out, f"{out}/ckpt").awaitTermination()
    if cut < PARTS:
        _split(spark, data_dir, "demographics", src, range(cut, PARTS))
        start_monitor(spark, stream(), demographics_columns(F.col), out, f"{out}/ckpt").awaitTermination()
    return tuple(latest_summary(spark, out).first())


def test_monitor_restart_equals_uninterrupted_run(spark, odd):
    assert _monitor(spark, odd, 1) == _monitor(spark, odd, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monitor_equals_batch_summary(spark, data_root, folder):
    got = _monitor(spark, f"{data_root}/{folder}", 2)
    batch = generalize_demographics(spark.read.parquet(f"{data_root}/{folder}/demographics.parquet"))
    qi = ["AGE", "GENDER", "RACE_1", "EDUCATION", "MARITAL_STATUS", "EMPLOYMENT"]
    s = risk.privacy_summary(batch, qi).first()
    classes = risk.distinct_combinations(batch, qi).first()["classes"]
    assert got == (s["rows_used"], classes, s["uniques"], s["k"])


def test_read_stream_reads_one_table(spark, odd):
    df = read_stream(spark, odd, "ace")
    assert df.isStreaming and "ace_1" in df.columns

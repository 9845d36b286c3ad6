"""Streaming jobs over questionnaire submissions.

Both read a table of ``data_dir`` as a file stream, run to the end of the
available input (``availableNow``) and return the final state.  Rerunning a
job with the same output and checkpoint folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet.operators.dedup import KEY, TIME
from discreet.plans.instruments import demographics_columns
from discreet.plans.release import DEMOGRAPHIC_QI
from discreet.session import job_dir
from discreet.streaming.monitor import latest_summary, start_monitor
from discreet.streaming.upsert import read_current, read_stream, stream_latest


def submission_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mental-health submissions streamed into a table of latest answers."""
    out = out_dir or job_dir(spark, "submission_stream_upsert")
    query = stream_latest(read_stream(spark, data_dir, "mental_health"), f"{out}/target", f"{out}/checkpoint")
    query.awaitTermination()
    return read_current(spark, f"{out}/target")


def uniques_stream_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Participants, classes, uniques and k of streamed demographics, latest answers only."""
    out = out_dir or job_dir(spark, "uniques_stream_monitor")
    # Of rows with equal times, the answers decide as in the batch jobs; columns after them can't change the class.
    stream = read_stream(spark, data_dir, "demographics").select(KEY, TIME, *DEMOGRAPHIC_QI)
    query = start_monitor(spark, stream, demographics_columns(F.col), out, f"{out}/checkpoint")
    query.awaitTermination()
    return latest_summary(spark, out)

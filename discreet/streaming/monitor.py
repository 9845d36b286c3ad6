"""Monitor re-identification risk of a stream of demographic answers.

Each participant counts once, in the class of their latest answers, by the
same rule as in :mod:`discreet.operators.dedup`.  Spark's state store holds
the latest row of every participant (a streaming aggregation in update mode),
so each micro-batch brings the participants whose answers changed.  They are
stored as ``moves/batch=<batch>``.  What earlier batches stored of the same
participants tells which class each of them leaves; the moves are folded into
a class-count table ``counts/v=<batch>`` (one row per class), and a one-row
summary ``summary/batch=<batch>`` follows: participants, classes, sample
uniques and k.  A batch replayed after a restart reads earlier batches only
and overwrites its own folders, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet.operators.clean import q
from discreet.operators.dedup import KEY, TIME, latest_struct


def class_key(columns: Sequence[Column]) -> Column:
    """One text key per class: the QI values as JSON, NULLs kept explicit."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def latest_classes(stream: DataFrame, qi_columns: Sequence[Column], key: str = KEY, order: str = TIME) -> DataFrame:
    """The class of each participant's latest answers: ``id``, the row ``latest`` that decides it, and ``cls``.

    ``stream`` has the key, the time and the columns that ``qi_columns`` read, in table order.
    """
    _, row = latest_struct(stream, key, order)
    latest = stream.filter(F.col(q(key)).isNotNull()).groupBy(F.col(q(key)).alias("id")).agg(F.max(row).alias("latest"))
    return latest.select("id", "latest", "latest.*").select("id", "latest", class_key(qi_columns).alias("cls"))


def class_moves(now: DataFrame, before: DataFrame | None) -> DataFrame:
    """How many participants each class gains or loses (``cls, n``) when the rows ``now`` follow those ``before``."""
    gains = now.select("cls", F.lit(1).alias("n"))
    if before is not None:
        left = before.join(now.select("id"), "id", "left_semi").groupBy("id").agg(F.max_by("cls", "latest").alias("cls"))
        gains = gains.unionAll(left.select("cls", F.lit(-1)))
    return gains.groupBy("cls").agg(F.sum("n").alias("n"))


def summarize(counts: DataFrame) -> DataFrame:
    """``participants, classes, uniques, k`` from a ``(cls, n)`` table."""
    live = counts.filter(F.col("n") > 0)
    return live.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("participants"),
        F.count("*").cast("long").alias("classes"),
        F.count_if(F.col("n") == 1).cast("long").alias("uniques"),
        F.min("n").cast("long").alias("k"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def start_monitor(
    spark: SparkSession,
    stream: DataFrame,
    qi_columns: Sequence[Column],
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Start the monitor; returns the ``StreamingQuery``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/moves/batch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        stored = spark.read.parquet(f"{out_dir}/moves")
        before = stored.filter(F.col("batch") < batch_id) if batch_id else None
        moved = class_moves(spark.read.parquet(folder), before)
        prev = None
        for b in range(batch_id - 1, -1, -1):
            if _exists(spark, f"{out_dir}/counts/v={b}/_SUCCESS"):
                prev = spark.read.parquet(f"{out_dir}/counts/v={b}")
                break
        merged = moved if prev is None else prev.unionByName(moved)
        counts = merged.groupBy("cls").agg(F.sum("n").alias("n")).filter(F.col("n") != 0)
        counts.write.mode("overwrite").parquet(f"{out_dir}/counts/v={batch_id}")
        stored = spark.read.parquet(f"{out_dir}/counts/v={batch_id}")
        summarize(stored).write.mode("overwrite").parquet(
            f"{out_dir}/summary/batch={batch_id}"
        )

    writer = latest_classes(stream, qi_columns).writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary after the most recent completed batch."""
    s = spark.read.parquet(f"{out_dir}/summary")
    last = s.agg(F.max("batch")).scalar()
    return s.filter(F.col("batch") == last).select("participants", "classes", "uniques", "k")

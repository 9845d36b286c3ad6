"""Stream questionnaire submissions into a table of each participant's latest answers.

The stream keeps, per participant, the maximum of ``struct(submitted_at,
answers...)`` in Spark's state store (a streaming aggregation in update
mode), so a late row older than the stored one never wins, however late it
arrives, and no row is dropped for lateness.  Each micro-batch's changed
participants are written to ``target/batch=<id>`` with overwrite, so a batch
replayed after a restart rewrites the same folder: the sink is idempotent
and the checkpoint makes the whole job exactly-once in effect.  The current
table is read by merging the batch folders with the same latest-row rule
(see :func:`read_current`); :func:`compact` folds them into one version.

For large state, configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet.operators.clean import q
from discreet.operators.dedup import KEY, TIME, latest_per_key, latest_struct


def read_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of ``data_dir``, stored as one file or as a folder of part files, read as a file stream.

    A micro-batch takes all files that have arrived, or at most
    ``max_files_per_trigger``.
    """
    folder, name = data_dir.rstrip("/"), f"{table}.parquet"
    stored = spark.read.parquet(f"{folder}/{name}")
    reader = spark.readStream.schema(stored.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(f.endswith(f"/{name}") for f in stored.inputFiles()[:1]):  # streams read folders: pick the one file
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(f"{folder}/{name}")


def stream_latest(
    source: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    key: str = KEY,
    order: str = TIME,
    available_now: bool = True,
):
    """Start the upsert stream; returns the ``StreamingQuery``."""
    columns = source.columns
    _, row = latest_struct(source, key, order)
    latest = source.filter(F.col(q(key)).isNotNull()).groupBy(q(key)).agg(F.max(row).alias("_row"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(q(key), "_row.*").select([q(c) for c in columns]).write.mode("overwrite").parquet(
            f"{target_dir}/batch={batch_id}"
        )

    writer = latest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_current(spark: SparkSession, target_dir: str, key: str = KEY, order: str = TIME) -> DataFrame:
    """The current table: the latest row per key over all written batches."""
    written = spark.read.parquet(target_dir).drop("batch")
    return latest_per_key(written, key, order)


def compact(spark: SparkSession, target_dir: str, out_dir: str) -> DataFrame:
    """Write the current table as one version (for readers that want a flat table)."""
    read_current(spark, target_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)

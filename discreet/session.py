"""Session helpers: job output folders and lineage cuts.

Jobs write their side outputs (releases, suppressed rows, hierarchies,
quarantine tables, stream targets) under the folder that the cluster names
in ``spark.checkpoint.dir``.  That folder must be shared storage on a
cluster (HDFS, S3, ...), so any executor can read what another wrote.
Only a local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint directory).  A local-mode session without one gets a new
    temporary folder, which is also registered as the checkpoint directory.
    A cluster session without one is an error: a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and job outputs"
            )
        root = tempfile.mkdtemp(prefix="discreet-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, run-unique output folder for one job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/discreet/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return it.

    Used for small intermediate tables that an iterative search reads many
    times.  A reliable checkpoint survives executor loss, unlike caching.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

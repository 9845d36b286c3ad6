"""A lasting table of latest rows that deliveries are merged into.

The table lives in a folder of its own and outlasts the jobs that write to it.
Every merge writes a new version beside the old ones and then adds a line to
the log, which names the newest version.  A merge that fails leaves no line,
so readers never see half a version, and merging a delivery again changes
nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discreet.operators.clean import q
from discreet.operators.dedup import KEY, TIME, latest_struct

LOG = "delivery int, participants long, inserted long, replaced long, unchanged long, table_rows long, version string"


@dataclass(frozen=True)
class LatestTable:
    """The latest row of each key, in a folder on shared storage.

    One writer at a time: two merges at once would both build on the same
    version, and one delivery would be missing from the newest.
    """

    spark: SparkSession
    folder: str
    key: str = KEY
    order: str = TIME

    def log(self) -> DataFrame:
        """One row per merged delivery, with what became of its keys; empty for a new table."""
        try:
            return self.spark.read.schema(LOG).json(f"{self.folder}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def _newest(self) -> tuple[int, str | None]:
        last = self.log().orderBy(F.desc("delivery")).first()
        return (last["delivery"], last["version"]) if last else (0, None)

    def read(self) -> DataFrame:
        """The current rows."""
        _, version = self._newest()
        if version is None:
            raise ValueError(f"nothing was merged into {self.folder} yet")
        return self.spark.read.parquet(f"{self.folder}/{version}").drop("_fate")

    def merge(self, delivery: DataFrame) -> None:
        """Insert new keys and replace rows by newer ones.

        Rows without a key are left out.  Of several rows with one key the
        latest counts; equal times go by the other columns, as in
        :func:`discreet.operators.dedup.latest_per_key`.  Old and new rows meet
        in one aggregation, which reduces a key's rows before the shuffle.
        """
        number, version = self._newest()
        stored = delivery.limit(0) if version is None else self.read().select(*map(q, delivery.columns))
        row = latest_struct(delivery, self.key, self.order)[1]
        rows = [
            df.where(F.col(q(self.key)).isNotNull()).select(q(self.key), row.alias("row"), F.lit(new).alias("new"))
            for df, new in ((stored, False), (delivery, True))
        ]
        merged = rows[0].unionAll(rows[1]).groupBy(q(self.key)).agg(
            F.max(F.when(~F.col("new"), F.col("row"))).alias("old"), F.max(F.when(F.col("new"), F.col("row"))).alias("new")
        )
        old, new = F.col("old"), F.col("new")
        fate = F.when(old.isNull(), "inserted").when(new > old, "replaced").when(new.isNotNull(), "unchanged")
        target = f"v{number + 1}-{uuid.uuid4().hex[:12]}"
        merged.select(q(self.key), F.greatest(old, new).alias("row"), fate.alias("_fate")).select(
            q(self.key), "row.*", "_fate"
        ).select(*map(q, delivery.columns), "_fate").write.parquet(f"{self.folder}/{target}")

        fates = self.spark.read.parquet(f"{self.folder}/{target}").agg(
            F.count("_fate").alias("participants"),
            *(F.count_if(F.col("_fate") == name).alias(name) for name in ("inserted", "replaced", "unchanged")),
            F.count("*").alias("table_rows"),
        )
        line = fates.select(F.lit(number + 1).alias("delivery"), "*", F.lit(target).alias("version"))
        line.write.mode("append").json(f"{self.folder}/log")

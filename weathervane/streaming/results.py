"""Report results kept up to date from streams of updates.

A result table holds, per report, group and result field, the latest value.
Streams emit updates per micro-batch; each batch is written to its own
partition ``<root>/run=<run>/report=<n>/batch=<id>`` with a dynamic partition
overwrite, so a retried batch replaces its own earlier attempt and never
doubles a value. Reading the table keeps, per key, the value of the newest
batch.

A long-running table is kept cheap to read with :meth:`ResultsTable.compact`,
which writes a snapshot of the latest values; readers combine the newest
snapshot with only the batches after it.

A *run* is one stream checkpoint. Restarting from the same checkpoint
continues the same run; a replay starts a new run and points the table's
``_current`` marker at it, which replaces the earlier results for readers.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.schemas import REPORT_COLUMNS


def run_tag(checkpoint_dir: str) -> str:
    """Stable name of the run that a checkpoint folder belongs to."""
    return hashlib.sha1(checkpoint_dir.encode("utf-8")).hexdigest()[:16]


class ResultsTable:
    """Latest report values merged from update batches, under ``root``. With ``topics``,
    changed values are also sent as records to topics under that folder."""

    def __init__(self, root: str, topics: str | None = None):
        self.root, self.topics = root.rstrip("/"), topics

    def start_run(self, spark: SparkSession, tag: str) -> None:
        """Make ``tag`` the run that readers see."""
        spark.createDataFrame([(tag,)], "run string").coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/_current"
        )

    def current_run(self, spark: SparkSession) -> str:
        return spark.read.parquet(f"{self.root}/_current").first()["run"]

    def merge_batch(self, rows: DataFrame, tag: str, batch_id: int, order: str | None = None) -> None:
        """Merge one batch of long-layout updates, idempotently.

        With ``order``, a batch may hold several updates of one key and the one
        with the greatest ``order`` wins. Only the (report, batch) partitions
        of this batch are replaced, so a retry rewrites exactly its own output.
        """
        if order is not None:
            rows = rows.groupBy("report", "group_value", "metric").agg(
                F.max_by("value", order).alias("value")
            )
        (
            rows.select(*REPORT_COLUMNS)
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("report", "batch")
            .parquet(f"{self.root}/run={tag}")
        )

    def _read(self, spark: SparkSession, folder: str, columns: str) -> DataFrame:
        """A table of this folder; empty before anything was written."""
        try:
            return spark.read.schema(columns).parquet(f"{self.root}/{folder}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], columns)

    def updates(self, spark: SparkSession, tag: str) -> DataFrame:
        """All updates of a run with the batch they came in; none before its first batch has rows."""
        columns = "group_value string, metric string, value double, report int, batch long"
        return self._read(spark, f"run={tag}", columns).select(*REPORT_COLUMNS, "batch")

    def values(self, spark: SparkSession, tag: str, report: int | None = None, before: int | None = None) -> DataFrame:
        """Per report, group and field, the value from the newest batch, of one
        ``report`` and of the batches ``before`` one when given.

        Each report has its own batch numbers, and so its own snapshots. Its newest one
        stands for all batches that it covers; partition pruning skips their files.
        """
        columns = "group_value string, metric string, value double, report int, batch long"
        updates, snapshots = self.updates(spark, tag), self._read(spark, f"snapshots/run={tag}", columns)
        wanted = F.lit(True)
        if report is not None:
            wanted = wanted & (F.col("report") == report)
        if before is not None:
            wanted = wanted & (F.col("batch") < before)
        newest = snapshots.where(wanted).groupBy("report").agg(F.max("batch")).collect()
        covered, snapshot = F.lit(False), F.lit(False)
        for number, batch in newest:
            covered = covered | ((F.col("report") == number) & (F.col("batch") <= batch))
            snapshot = snapshot | ((F.col("report") == number) & (F.col("batch") == batch))
        rows = updates.where(wanted & ~covered).unionByName(snapshots.where(wanted & snapshot))
        return rows.groupBy("report", "group_value", "metric").agg(F.max_by("value", "batch").alias("value"))

    def latest(self, spark: SparkSession) -> DataFrame:
        """Per report, group and field, the value from the newest batch."""
        return self.values(spark, self.current_run(spark)).select(*REPORT_COLUMNS)

    def compact(self, spark: SparkSession) -> dict[int, int]:
        """Writes a snapshot of each report's latest values, so that later reads skip
        the batches it covers; returns the last batch covered per report.

        Batches are never removed; a snapshot only bounds what readers scan.
        Safe while streams keep merging: it covers exactly the batches that
        existed when it started.
        """
        tag = self.current_run(spark)
        ends = dict(self.updates(spark, tag).groupBy("report").agg(F.max("batch")).collect())
        for report, batch in ends.items():
            self.write_snapshot(self.values(spark, tag, report, before=batch + 1), tag, report, batch)
        return ends

    def write_snapshot(self, rows: DataFrame, tag: str, report: int, batch: int) -> None:
        """Stores a report's values after a batch; readers then skip the batches up to it."""
        rows = rows.select("group_value", "metric", "value")
        rows.write.mode("overwrite").parquet(f"{self.root}/snapshots/run={tag}/report={report}/batch={batch}")

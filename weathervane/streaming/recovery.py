"""Report results rebuilt from the streams' own state.

Each report stream keeps one row per group in its checkpoint. When the results table is
lost and the topics no longer hold the old records, these rows give every report back as
its stream last had it. The checkpoints are only read, so the streams can go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.functions.formatting import to_fahrenheit
from weathervane.operators.aggregates import MAX_SEED, MIN_SEED, mean
from weathervane.operators.filters import RED
from weathervane.plans.reports import REPORTS, as_report_rows
from weathervane.streaming.results import ResultsTable
from weathervane.streaming.runner import ALL_REPORTS, Deployment


def _fields(report: int) -> list[Column]:
    """A report's result fields from the partial aggregates that its state holds."""
    low, high = F.col("value.min"), F.col("value.max")
    seeded = [F.least(low, F.lit(MIN_SEED)), F.greatest(high, F.lit(MAX_SEED))]
    if report in (1, 2, 5, 6):
        return [F.col("value.count")]
    if report == 3:
        return seeded
    if report == 4:
        return [to_fahrenheit(t) for t in seeded]
    if report == 8:
        return [high]
    if report == 11:  # a sum of temperatures and one of pairs, which bear the same name
        total = F.col("value").cast("struct<total: double, n: long, low: double, high: double>")
        return [mean(total["total"] / total["n"], total["low"], total["high"])]
    return [low] if report in (7, 9) else [mean(F.col("value.sum") / F.col("value.count"), low, high)]


def report_from_state(spark: SparkSession, checkpoint: str, report: int) -> DataFrame:
    """One report's rows in the long layout, as its stream had them after its last batch."""
    group, metrics = REPORTS[report]
    state = spark.read.format("statestore").load(checkpoint)
    key = F.lit(RED) if report == 9 else F.col(f"key.{group}")  # report 9 has one group and no key
    return as_report_rows(report, state.select(key.alias(group), *[f.alias(m) for f, m in zip(_fields(report), metrics)]))


def rebuild_results(
    spark: SparkSession, deployment: Deployment, results: ResultsTable, reports: tuple[int, ...] = ALL_REPORTS
) -> DataFrame:
    """Writes the results of a deployment's run anew into ``results`` and returns them.

    They are stored as snapshots of the streams' last batches, so what the streams merge
    afterwards comes on top. Reports whose stream has not run yet are left out of ``reports``.
    """
    for report in reports:
        checkpoint = deployment.checkpoint(f"report-{report}")
        last = spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]
        results.write_snapshot(report_from_state(spark, checkpoint, report), deployment.run, report, last)
    results.start_run(spark, deployment.run)
    return results.latest(spark)

"""Run the reports continuously, resume them after a stop, or replay them.

A deployment lives under one root folder::

    <root>/runs/<run>/readings        typed readings + quarantine (ingest sink)
    <root>/runs/<run>/alerts          typed alerts + quarantine (ingest sink)
    <root>/runs/<run>/matches         statistics of matched alerts and readings, per batch
    <root>/runs/<run>/pairs           the matched pairs, if kept
    <root>/runs/<run>/unmatched       newest records, which later ones may still match
    <root>/runs/<run>/late-pairs      pairs of late records, added by repairs
    <root>/runs/<run>/checkpoints/*   one checkpoint per streaming query
    <root>/results                    latest value per report, group and field
    <root>/result-topics              changed values as keyed records, if published

Starting again with the same root resumes the current run from its
checkpoints: offsets and aggregate state come back, so records read before the
stop count once. A replay starts a new run - new checkpoints, reading from the
oldest retained record - and switches the results table to it when it starts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weathervane.operators.lateness import DEFAULT_DELAY_SECONDS
from weathervane.sources.workspace import make_folder, unsorted_writes
from weathervane.streaming.ingest import start_ingest, typed_table
from weathervane.streaming.matches import start_match_stream
from weathervane.streaming.reports import (
    ALERT_REPORTS,
    JOINED_REPORTS,
    READING_REPORTS,
    start_joined_report_stream,
    start_report_stream,
)
from weathervane.streaming.results import ResultsTable

ALL_REPORTS = READING_REPORTS + ALERT_REPORTS + JOINED_REPORTS


@dataclass(frozen=True)
class Deployment:
    """Folders of one streaming deployment of the reports."""

    root: str
    run: str
    publish: bool = False

    @property
    def readings(self) -> str:
        return f"{self.root}/runs/{self.run}/readings"

    @property
    def alerts(self) -> str:
        return f"{self.root}/runs/{self.run}/alerts"

    @property
    def matches(self) -> str:
        return f"{self.root}/runs/{self.run}/matches"

    @property
    def unmatched(self) -> str:
        return f"{self.root}/runs/{self.run}/unmatched"

    @property
    def pairs(self) -> str:
        return f"{self.root}/runs/{self.run}/pairs"

    @property
    def late_pairs(self) -> str:
        return f"{self.root}/runs/{self.run}/late-pairs"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/runs/{self.run}/checkpoints/{name}"

    @property
    def results(self) -> ResultsTable:
        return ResultsTable(f"{self.root}/results", f"{self.root}/result-topics" if self.publish else None)


def open_deployment(spark: SparkSession, root: str, replay: bool = False, publish: bool = False) -> Deployment:
    """The deployment's current run, or a new one for a first start or a replay. With
    ``publish``, its streams also send each changed value to the report's result topic."""
    root = root.rstrip("/")
    results = ResultsTable(f"{root}/results")
    run = None
    if not replay:
        try:
            run = results.current_run(spark)
        except AnalysisException:
            run = None
    if run is None:
        run = uuid.uuid4().hex[:16]
        results.start_run(spark, run)
    return Deployment(root, run, publish)


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def run_joined_reports(
    spark: SparkSession, deployment: Deployment, reports: tuple[int, ...] = JOINED_REPORTS, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start the joined reports among ``reports`` on the stored statistics and late pairs."""
    make_folder(spark, deployment.matches)
    make_folder(spark, deployment.late_pairs)
    results, run = deployment.results, deployment.run
    return [
        start_joined_report_stream(
            spark, deployment.matches, deployment.late_pairs, report, results, run, deployment.checkpoint(f"report-{report}"), trigger
        )
        for report in reports
        if report in JOINED_REPORTS
    ]


def run_report_streams(
    spark: SparkSession,
    readings_raw: DataFrame,
    alerts_raw: DataFrame,
    deployment: Deployment,
    as_of: str | None,
    reports: tuple[int, ...] = ALL_REPORTS,
    trigger: dict | None = None,
    ingest_partitions: int | None = None,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    keep_pairs: bool | None = None,
) -> list[StreamingQuery]:
    """Start ingest, report and join streams for ``reports``.

    With the default trigger (process what is available, then stop) the stages
    run one after the other and the call returns when all are done. With a
    continuous trigger every query starts at once and keeps running; the
    queries are returned so the caller can stop them. ``ingest_partitions``
    is passed to :func:`~weathervane.streaming.ingest.start_ingest`,
    ``delay_seconds`` to the join. The pairs table is kept if there is a joined
    report, and with ``keep_pairs`` always or never. Its size is the number of pairs,
    which grows with the square of the rate of records; the reports do without it,
    but a repair of late pairs needs it.
    """
    joins = bool(keep_pairs) or any(r in JOINED_REPORTS for r in reports)
    once = trigger is None or trigger.get("availableNow") or trigger.get("once")
    needs_readings = joins or any(r in READING_REPORTS for r in reports)
    needs_alerts = joins or any(r in ALERT_REPORTS for r in reports)
    started: list[StreamingQuery] = []

    stage: list[StreamingQuery] = []
    topics = [
        ("readings", readings_raw, deployment.readings, needs_readings),
        ("alerts", alerts_raw, deployment.alerts, needs_alerts),
    ]
    with unsorted_writes(spark):
        for kind, raw, table, needed in topics:
            if needed:
                checkpoint = deployment.checkpoint(f"ingest-{kind}")
                stage.append(start_ingest(raw, kind, table, checkpoint, trigger, partitions=ingest_partitions))
        started += stage
        if once:
            _await(stage)

    stage = []
    results, run = deployment.results, deployment.run
    # One stream definition per table, shared: each query still reads it with
    # its own source and offsets.
    typed_readings = typed_table(spark, deployment.readings, "readings", streaming=True) if needs_readings else None
    typed_alerts = typed_table(spark, deployment.alerts, "alerts", streaming=True) if needs_alerts else None
    for report in reports:
        if report in READING_REPORTS:
            src = typed_readings
        elif report in ALERT_REPORTS:
            src = typed_alerts
        else:
            continue
        stage.append(start_report_stream(src, report, results, run, deployment.checkpoint(f"report-{report}"), trigger))
    if joins:
        stage.append(
            start_match_stream(
                typed_alerts,
                typed_readings,
                deployment.matches,
                None if keep_pairs is False else deployment.pairs,
                deployment.unmatched,
                deployment.checkpoint("matches"),
                as_of,
                trigger,
                delay_seconds,
            )
        )
    started += stage
    if once:
        _await(stage)

    stage = run_joined_reports(spark, deployment, reports, trigger)
    started += stage
    if once:
        _await(stage)
    return started


def replay_reports(
    spark: SparkSession,
    readings_raw: DataFrame,
    alerts_raw: DataFrame,
    root: str,
    as_of: str | None,
    reports: tuple[int, ...] = ALL_REPORTS,
    ingest_partitions: int | None = None,
) -> DataFrame:
    """Recompute ``reports`` from the oldest retained record with fresh state,
    replacing the deployment's earlier results; returns the new results."""
    deployment = open_deployment(spark, root, replay=True)
    run_report_streams(spark, readings_raw, alerts_raw, deployment, as_of, reports, ingest_partitions=ingest_partitions)
    return deployment.results.latest(spark)


def resume_reports(
    spark: SparkSession,
    readings_raw: DataFrame,
    alerts_raw: DataFrame,
    root: str,
    as_of: str | None,
    reports: tuple[int, ...] = ALL_REPORTS,
    ingest_partitions: int | None = None,
) -> DataFrame:
    """Continue the deployment's current run from its checkpoints (or start one)
    over what the inputs hold now; returns the latest results."""
    deployment = open_deployment(spark, root)
    run_report_streams(spark, readings_raw, alerts_raw, deployment, as_of, reports, ingest_partitions=ingest_partitions)
    return deployment.results.latest(spark)

"""Run the CDC ingest job and related streams against an export, including simulated restarts and crashes."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from itertools import islice
from typing import NoReturn

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.jobs.daily import load_and_check
from orderwake.operators.codec import decode
from orderwake.plans.export import Sandbox
from orderwake.plans.feeding import deliveries, run_daily
from orderwake.schemas import EVENT_COLUMNS
from orderwake.sources.commits import Batch
from orderwake.sources.topics import open_topic
from orderwake.streaming.appends import start_capture, start_dead_letters, start_landing
from orderwake.streaming.ingest import IngestJob, start_ingest
from orderwake.streaming.subscription import Subscription, catch_up, running

FIRST_START = datetime(2025, 3, 18, tzinfo=UTC)
FIRST_STOP = datetime(2025, 3, 19, tzinfo=UTC)


class CrashingIngestJob(IngestJob):
    """Ingest job with an injected failure after its first append and before the merge."""

    crashed = False

    def merge(self, events: DataFrame, batch: Batch) -> NoReturn:
        self.crashed = True
        raise RuntimeError(
            f"rehearsed crash between append and merge of batch {batch.number}"
        )

    def run_until_crash(self, subscription: Subscription) -> None:
        """Process the available messages, suppressing only the injected failure."""
        try:
            self.start(subscription).awaitTermination()
        except StreamingQueryException:
            if not self.crashed:
                raise


def cdc_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire backlog in one micro-batch and return the state table."""
    sandbox = Sandbox(spark, data_dir)
    start_ingest(
        spark, sandbox.backlog(), *_prepare_outputs(sandbox)
    ).awaitTermination()
    return sandbox.read("state")


def cdc_ingest_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one micro-batch per day, restarting the job between days, and return the state table."""
    sandbox = Sandbox(spark, data_dir)
    run_daily(sandbox, start_ingest, *_prepare_outputs(sandbox))
    return sandbox.read("state")


def cdc_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one micro-batch per day and return the per-batch reports."""
    sandbox = Sandbox(spark, data_dir)
    run_daily(sandbox, start_ingest, *_prepare_outputs(sandbox), sandbox.at("reports"))
    return sandbox.read("reports")


def cdc_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the ingest job once between append and merge, restart it, and return the history table."""
    sandbox = Sandbox(spark, data_dir)
    crashing_job = CrashingIngestJob(spark, *_prepare_outputs(sandbox))
    with deliveries(sandbox) as feeder:
        for _ in feeder.daily():
            if not crashing_job.crashed:
                crashing_job.run_until_crash(feeder.subscription)
            start_ingest(
                spark, feeder.subscription, *_prepare_outputs(sandbox)
            ).awaitTermination()
    return sandbox.read("history")


def cdc_ingest_live_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job continuously while messages arrive and return the state table.

    The job is restarted after the first batch of messages to simulate a supervisor restart. A
    file-based topic replaces the broker; the same job runs against Kafka with ``kafka://`` locations.
    """
    sandbox = Sandbox(spark, data_dir)
    job = IngestJob(spark, *_prepare_outputs(sandbox))
    with deliveries(sandbox) as feeder:
        live_subscription = replace(feeder.subscription, interval="0 seconds")
        days = feeder.daily()
        for run_days in (islice(days, 1), days):
            with running(job.start(live_subscription)) as query:
                for _ in run_days:
                    catch_up(query)
    return sandbox.read("state")


def dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backlog's dead letters and return their payloads and decoded fields."""
    sandbox = Sandbox(spark, data_dir)
    start_dead_letters(
        spark, sandbox.backlog(), sandbox.at("dead-letters")
    ).awaitTermination()
    dead_letters = open_topic(spark, sandbox.at("dead-letters")).read()
    return decode(dead_letters).selectExpr(
        "string(msg_value) AS letter", *EVENT_COLUMNS
    )


def raw_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and timestamp every message without validation and return the landing table."""
    sandbox = Sandbox(spark, data_dir)
    start_landing(spark, sandbox.backlog(), sandbox.at("landing")).awaitTermination()
    return sandbox.read("landing")


def daily_run_with_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load into four initially empty outputs and return their row counts."""
    sandbox = Sandbox(spark, data_dir)
    return load_and_check(
        spark,
        sandbox.backlog(),
        *map(sandbox.at, ("history", "state", "dead-letters", "metrics")),
    )


def topic_read_from_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = FIRST_START,
    first_stop: datetime = FIRST_STOP,
) -> DataFrame:
    """Consume from the latest offsets and return the messages read in the first run and after a restart."""
    sandbox = Sandbox(spark, data_dir)
    broker_time = F.col("broker_time")
    with deliveries(sandbox) as feeder:
        subscription = replace(feeder.subscription, start="latest")
        feeder.deliver(broker_time < first_start)
        with running(
            start_capture(
                spark,
                replace(subscription, interval="0 seconds"),
                sandbox.at("read"),
                run_no=1,
            )
        ) as query:
            feeder.deliver((broker_time >= first_start) & (broker_time < first_stop))
            catch_up(query)
        feeder.deliver(broker_time >= first_stop)
        start_capture(
            spark, subscription, sandbox.at("read"), run_no=2
        ).awaitTermination()
    return sandbox.read("read").selectExpr(
        "partition_id",
        "msg_offset",
        "msg_key",
        "broker_time",
        "bigint(length(msg_value)) AS value_bytes",
        "run_no",
    )


def _prepare_outputs(sandbox: Sandbox) -> tuple[str, str, str]:
    """Return the locations of an empty history table, a copy of the exported state, and the dead-letter topic."""
    return sandbox.at("history"), sandbox.state_copy, sandbox.at("dead-letters")

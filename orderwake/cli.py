"""Command-line interface. Each command maps to a job function, and its options to that function's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderwake.jobs import (
    daily,
    erasure,
    history,
    lag,
    metrics,
    rejects,
    rollback,
    state,
    tables,
)
from orderwake.plans.index import get_all_plans
from orderwake.session import build_session
from orderwake.sources.tables import read_table
from orderwake.streaming import appends, ingest, matching, upserts, windows
from orderwake.streaming.subscription import START_POSITIONS, Subscription


def run_plan(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined plan on a directory of exported tables."""
    plans = get_all_plans()
    if name not in plans:
        raise SystemExit(
            f"unknown plan {name!r}; choose from: {', '.join(sorted(plans))}"
        )
    return plans[name](spark, data_dir)


COMMANDS: dict[str, Callable] = {
    "ingest": ingest.start_ingest,
    "metrics": windows.start_status_metrics,
    "land": appends.start_landing,
    "daily": daily.load_and_check,
    "maintain": daily.maintain_tables,
    "check-not-empty": daily.check_not_empty,
    "create-tables": tables.create_tables,
    "adopt-history": tables.adopt_history,
    "adopt-state": tables.adopt_state,
    "show": read_table,
    "show-metrics": metrics.read_metrics,
    "files": tables.list_files,
    "unused-folders": tables.list_unused_folders,
    "rebuild-state": state.rebuild_state,
    "repair-state": state.repair_state,
    "recover-state": state.recover_state,
    "roll-back": rollback.roll_back_period,
    "erase-users": erasure.erase_users,
    "lag": lag.report_lag,
    "backfill-metrics": metrics.backfill_metrics,
    "restate-metrics": metrics.restate_late_events,
    "quarantine": rejects.split_topic,
    "redrive": rejects.redrive_letters,
    "deduplicate-history": history.deduplicate_history,
    "archive-history": history.archive_history,
    "add-event-type": history.append_with_event_type,
    "publish-history": history.publish_history,
    "version-history": history.version_history,
    "sketch-history": history.sketch_history,
    "estimate-span": history.estimate_span,
    "sample-orders": history.sample_orders,
    "stream-capture": appends.start_capture,
    "stream-dead-letters": appends.start_dead_letters,
    "stream-history": appends.start_history_append,
    "stream-deduplicated": appends.start_deduplicated_append,
    "stream-enriched": appends.start_enrichment,
    "stream-sliding-metrics": windows.start_sliding_metrics,
    "stream-sessions": windows.start_user_sessions,
    "stream-latest-events": upserts.start_latest_events,
    "stream-status-totals": upserts.start_status_totals,
    "stream-order-metrics": upserts.start_order_metrics,
    "stream-payment-deadlines": upserts.start_payment_deadlines,
    "stream-versions": upserts.start_versioning,
    "stream-routing": matching.start_routing,
    "stream-matching": matching.start_matching,
    "plan": run_plan,
}

# These jobs report on current activity, so they skip the backlog on their first start.
_LATEST_OFFSET_JOBS = (windows.start_status_metrics, appends.start_landing)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a new Spark session, with job reports written to the log."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("orderwake").setLevel(logging.INFO)
    execute(build_session(f"orderwake {args.command}"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="orderwake", description="Change-data-capture for order events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _add_options(subparser, job)
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, then await its streaming query, or show or save its DataFrame."""
    job = COMMANDS[args.command]
    kwargs = {}
    for param, param_type in _get_job_parameters(job):
        if param_type is Subscription:
            subscription_args = (
                args.source,
                args.progress,
                args.start,
                args.interval,
                dict(args.source_option),
            )
            kwargs[param.name] = Subscription(*subscription_args)
        elif param_type == Mapping[str, str]:
            kwargs[param.name] = dict(getattr(args, param.name))
        else:
            kwargs[param.name] = getattr(args, param.name)

    result = job(spark, **kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.save_to:
        result.write.parquet(args.save_to)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for param, param_type in _get_job_parameters(job):
        flag = "--" + param.name.replace("_", "-")
        if param_type is Subscription:
            _add_subscription_options(
                parser, "latest" if job in _LATEST_OFFSET_JOBS else "earliest"
            )
        elif param_type == Mapping[str, str]:
            parser.add_argument(
                flag, type=pair, nargs="+", required=True, metavar="NAME=LOCATION"
            )
        else:
            converters = {
                int: int,
                float: float,
                date: date.fromisoformat,
                datetime: instant,
                timedelta: span,
            }
            converter = next(
                (
                    fn
                    for cls, fn in converters.items()
                    if param_type in (cls, cls | None)
                ),
                str,
            )
            if param.default is param.empty:
                parser.add_argument(flag, type=converter, required=True)
            else:
                parser.add_argument(
                    flag,
                    type=converter,
                    default=param.default,
                    help="default: %(default)s",
                )
    if typing.get_type_hints(job)["return"] is DataFrame:
        parser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing it",
        )


def _add_subscription_options(parser: argparse.ArgumentParser, start: str) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="kafka://SERVERS/TOPIC, or a folder of Parquet messages",
    )
    parser.add_argument(
        "--progress",
        required=True,
        help="a shared folder of this job's own for its progress",
    )
    parser.add_argument(
        "--start",
        choices=START_POSITIONS,
        default=start,
        help=f"first start only; default: {start}",
    )
    parser.add_argument(
        "--interval", help="keep running with a batch per interval, such as '1 minute'"
    )
    parser.add_argument(
        "--source-option", type=pair, action="append", default=[], metavar="NAME=VALUE"
    )


def _get_job_parameters(job: Callable) -> list[tuple[inspect.Parameter, type]]:
    type_hints = typing.get_type_hints(job)
    params = inspect.signature(job).parameters
    return [
        (param, type_hints[name]) for name, param in params.items() if name != "spark"
    ]


def pair(text: str) -> tuple[str, str]:
    """Parse ``name=value``."""
    name, value = text.split("=", 1)
    return name, value


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def span(text: str) -> timedelta:
    """Parse a duration such as ``10 minutes`` or ``1 hour``."""
    count, unit = text.split()
    unit = unit.removesuffix("s") + "s"
    if unit not in ("seconds", "minutes", "hours", "days"):
        raise ValueError(f"unknown unit in {text!r}")
    return timedelta(**{unit: float(count)})

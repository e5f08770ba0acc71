"""Tests that the CLI dispatches to jobs with correctly typed arguments."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest

from orderwake.cli import COMMANDS, build_parser, execute
from orderwake.sources.tables import read_table
from tests.building import event, make_dataframe, send
from tests.comparing import rows


def parse_cli_args(command: str, **options):
    flags = [
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    ]
    return build_parser().parse_args([command, *flags])


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert f"orderwake {command}" in capsys.readouterr().out


def test_parses_timestamps_durations_and_starting_offsets():
    metrics_args = parse_cli_args(
        "metrics", source="s", progress="p", output="o", lateness="1 hour"
    )
    assert (metrics_args.start, metrics_args.size, metrics_args.lateness) == (
        "latest",
        timedelta(minutes=5),
        timedelta(hours=1),
    )
    archive_args = parse_cli_args(
        "archive-history", history="h", retained="r", archive="a", cutoff="2025-03-10"
    )
    assert archive_args.cutoff == datetime(2025, 3, 10, tzinfo=UTC)
    with pytest.raises(SystemExit, match="2"):
        parse_cli_args(
            "metrics", source="s", progress="p", output="o", lateness="1 moon"
        )


def test_end_to_end_from_table_creation_to_saved_result(spark, topic, place, capsys):
    tables = {"history": place("history"), "state": place("state")}
    send(topic, [event("a", "c", 1), event("b", "u", 1, second=5)])
    execute(spark, parse_cli_args("create-tables", **tables, metrics=place("metrics")))
    execute(
        spark,
        parse_cli_args(
            "ingest",
            **tables,
            source=topic,
            progress=place("progress"),
            dead_letters=place("letters"),
        ),
    )
    execute(spark, parse_cli_args("check-not-empty", table=place("state")))
    (superseded_file,) = read_table(spark, place("state")).inputFiles()
    execute(
        spark,
        parse_cli_args("rebuild-state", history=place("history"), state=place("state")),
    )
    execute(spark, parse_cli_args("maintain", tables=f"state={place('state')}"))
    execute(spark, parse_cli_args("unused-folders", location=place("state")))
    assert superseded_file.split("/")[-3] in capsys.readouterr().out
    execute(
        spark, parse_cli_args("show", location=place("state"), save_to=place("out"))
    )
    assert rows(spark.read.parquet(place("out")), "order_id", "last_event_id") == [
        (1, "b")
    ]


def test_estimates_date_range_from_stored_sketches(spark, place):
    events = [
        event(order_id=order_id, second=86_400 * day)
        for order_id, day in ((1, 0), (1, 1), (2, 1), (3, 2))
    ]
    make_dataframe(spark, events).write.parquet(place("plain"))
    execute(
        spark,
        parse_cli_args(
            "adopt-history", dataset=place("plain"), history=place("history")
        ),
    )
    execute(
        spark,
        parse_cli_args(
            "sketch-history", history=place("history"), output=place("sketches")
        ),
    )
    date_range = {"first_day": "2025-03-17", "last_day": "2025-03-18"}
    execute(
        spark,
        parse_cli_args(
            "estimate-span",
            sketches=place("sketches"),
            **date_range,
            save_to=place("out"),
        ),
    )
    assert rows(spark.read.parquet(place("out"))) == [(3, 2, 1)]


def test_plans_run_by_name(spark, exports, capsys):
    execute(
        spark,
        parse_cli_args("plan", name="table_file_stats", data_dir=exports / "sf0.001"),
    )
    assert "orders_current" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unknown plan"):
        execute(
            spark, parse_cli_args("plan", name="absent", data_dir=exports / "sf0.001")
        )

"""Every plan that has SQL beside it must give that SQL's result, on tidy, awkward and empty input."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from orderwake.jobs.daily import CheckFailed
from orderwake.operators.slices import ROWS_PER_SLICE_SETTING
from orderwake.plans.index import get_all_plans
from orderwake.sources.key_ranges import ROWS_PER_RANGE_SETTING
from tests.building import make_edge_case_tables, write_export
from tests.comparing import assert_matches_sql, physical_plan, get_reference_sql

PLANS = get_all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]

# Makes small input take the paths of large input: sliced groups, many key ranges, shuffled joins.
LARGE_INPUT_CONF = {
    ROWS_PER_SLICE_SETTING: "12",
    ROWS_PER_RANGE_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Names the test that a session, or a stream's copy of it, is working for.
TEST_SETTING = "spark.orderwake.test"


class Outcome(NamedTuple):
    """A plan's result, and the physical plans of that and of everything that it wrote on the way."""

    data_dir: str
    physical_plan: str
    rows: pa.Table


@pytest.fixture(scope="module")
def inputs(exports, tmp_path_factory):
    """For each test, its export and session settings."""
    awkward = write_export(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )
    return {
        test_sample_export: (str(exports / "sf0.001"), {}),
        test_awkward_export_treated_as_large: (awkward, LARGE_INPUT_CONF),
        test_empty_export: (write_export(tmp_path_factory.mktemp("empty")), {}),
    }


@pytest.fixture(scope="module")
def runs(request, spark, inputs):
    """Start the plans of all selected tests, a few at a time: on small input one cannot fill the cores."""

    def run(test):
        data_dir, settings = inputs[test.function]
        session = spark.newSession()
        for setting in settings.items():
            session.conf.set(*setting)
        session.conf.set(TEST_SETTING, test.name)
        result = PLANS[test.callspec.params["name"]](session, data_dir)
        return Outcome(
            data_dir,
            "".join([*written[test.name], physical_plan(result)]),
            result.toArrow(),
        )

    def note_and_write(writer, *arguments, **options):
        name = writer._spark.conf.get(TEST_SETTING, "")
        if name.startswith(test_sample_export.__name__):
            written[name].append(physical_plan(writer._df))
        write(writer, *arguments, **options)

    written = defaultdict(list)
    write = DataFrameWriter.parquet
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", note_and_write)
        yield {
            test: pool.submit(run, test)
            for test in request.session.items
            if test.function in inputs
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, runs) -> Future[Outcome]:
    return runs[request.node]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_sample_export(run, name):
    outcome = run.result()
    assert_matches_sql(outcome.rows, get_reference_sql(PLANS[name]), outcome.data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", outcome.physical_plan
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_awkward_export_treated_as_large(run, name):
    outcome = run.result()
    assert_matches_sql(outcome.rows, get_reference_sql(PLANS[name]), outcome.data_dir)


@pytest.mark.parametrize("name", PLANS)
def test_empty_export(run, name):
    if name == "daily_run_with_checks":
        assert isinstance(run.exception(), CheckFailed)
    elif name in PLANS_WITH_SQL:
        assert_matches_sql(
            run.result().rows, get_reference_sql(PLANS[name]), run.result().data_dir
        )
    else:
        assert run.result().rows.num_rows == (
            72 if name == "order_volume_forecast" else 0
        )

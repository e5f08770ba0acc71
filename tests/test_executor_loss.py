"""Tests that results are unaffected by executor loss."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from orderwake.plans.index import get_all_plans
from orderwake.session import get_shared_folder
from tests.building import make_edge_case_tables, write_export
from tests.comparing import assert_matches_sql, get_reference_sql

# These plans reuse an intermediate result.
MATERIALIZING_PLANS = [
    "cdc_ingest_restarts",
    "stream_status_totals",
    "stream_live_order_metrics",
    "history_retention",
    "metrics_late_restatement",
    "merge_file_overlap",
]


def simulate_executor_loss(spark) -> None:
    """Remove all cached blocks and unregister all shuffle outputs to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", MATERIALIZING_PLANS)
def test_executor_loss_after_each_write_does_not_change_results(
    spark, tmp_path, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    data_dir = write_export(tmp_path, **make_edge_case_tables(seed=7))
    plan = get_all_plans()[name]
    result = plan(spark, data_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result.toArrow(), get_reference_sql(plan), data_dir)


def test_shared_folder_is_session_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)

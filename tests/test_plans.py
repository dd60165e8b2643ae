"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re
from collections.abc import Callable
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from playtally.analytics import queries as analytics
from playtally.catalog import JOBS
from playtally.plans.warehouse import load_warehouse
from playtally.quality import queries as quality
from tests.support import settings


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_executed_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


def capture_job_plans(job: Callable, spark: SparkSession, data_dir: str) -> list[str]:
    """Run the job and return the physical plans of its result and of every DataFrame it writes."""
    with (
        patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as parquet_spy,
        patch.object(
            DataFrameWriter, "save", autospec=True, side_effect=DataFrameWriter.save
        ) as save_spy,
    ):
        result = job(spark, data_dir)
    return [
        get_executed_plan(result),
        *(
            get_executed_plan(call.args[0]._df)
            for call in parquet_spy.call_args_list + save_spy.call_args_list
        ),
    ]


def count_table_scans(
    job: Callable, spark: SparkSession, data_dir: str, location: str
) -> int:
    """Count scans of the table at `location` across the plans returned by `capture_job_plans`."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = capture_job_plans(job, spark, data_dir)
    return sum(
        f"{location}]" in scan
        for plan in plans
        for scan in re.findall(r"FileScan .*", plan)
    )


def test_warehouse_load_shuffles_full_event_rows_at_most_twice_without_caching(
    spark, awkward_dir, no_broadcast
):
    plans = capture_job_plans(load_warehouse, spark, awkward_dir)
    assert not any("InMemoryTableScan" in plan for plan in plans)
    # An Exchange shuffles the output of its child operator, which is printed on the next line.
    shuffle_inputs = [
        line
        for plan in plans
        for line in re.findall(r"Exchange \w+partitioning.*\n(.*)", plan)
    ]
    assert 1 <= sum("metadata_json" in line for line in shuffle_inputs) <= 2


def test_warehouse_load_scans_input_three_times(spark, awkward_dir):
    assert (
        count_table_scans(
            load_warehouse, spark, awkward_dir, f"{awkward_dir}/game_events.parquet"
        )
        == 3
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not name.startswith("stream_")]
)
def test_batch_jobs_avoid_cross_joins_unpartitioned_windows_and_row_wise_udfs(
    spark, empty_dir, name
):
    for plan in capture_job_plans(JOBS[name], spark, empty_dir):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert not re.search(
            r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
        )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (analytics.dau, {"player_id", "session_start_utc"}),
        (analytics.daily_revenue, {"purchase_id", "purchase_time_utc", "price_eur"}),
        (
            analytics.peak_concurrency,
            {
                "session_id",
                "player_id",
                "session_start_utc",
                "session_end_utc",
                "received_at",
            },
        ),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, query, columns):
    assert set.union(*get_scanned_columns(query(spark, sample_dir))) == columns


def test_retention_scans_each_table_once(spark, sample_dir):
    assert (
        len(get_scanned_columns(analytics.ab_session_retention(spark, sample_dir))) == 2
    )


@pytest.mark.parametrize(
    "query", [analytics.top_products, analytics.season_leaderboard]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [analytics.cohort_activity, quality.orphan_rows, quality.purchase_price_audit],
)
def test_tables_above_threshold_are_not_broadcast(
    spark, sample_dir, no_broadcast, query
):
    assert "BroadcastExchange" not in get_executed_plan(query(spark, sample_dir))

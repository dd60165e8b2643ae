"""Tests that compare each query with its SQL definition on realistic, edge-case and empty data."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from playtally.catalog import JOBS
from playtally.definitions import has_definition
from tests.support import assert_matches_sql_definition

JOBS_WITH_DEFINITION = [name for name, job in JOBS.items() if has_definition(job)]
CASES = [
    *(("sample_dir", name) for name in JOBS_WITH_DEFINITION),
    *(("awkward_dir", name) for name in JOBS),
    *(("empty_dir", name) for name in JOBS),
]


def check(spark: SparkSession, job: Callable, data_dir: str, broadcast: bool) -> None:
    """Run a job and compare it with its SQL definition.

    Jobs without a definition are only smoke-tested here; their results are checked elsewhere.
    """
    session = spark.newSession()
    if not broadcast:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = job(session, data_dir)
    if has_definition(job):
        assert_matches_sql_definition(result_df, job, data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, as each is too small to use all available cores."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["data"], case["name"]): pool.submit(
                check,
                spark,
                JOBS[case["name"]],
                request.getfixturevalue(case["data"]),
                case["data"] != "awkward_dir",
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_sql_definition(checks, data, name):
    checks[data, name].result()

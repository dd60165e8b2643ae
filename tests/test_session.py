"""Session helpers leave the caller's SparkSession unchanged."""

import pytest

from playtally.session import (
    run_concurrently,
    default_settings,
    persisted,
    with_smaller_splits,
)
from tests.support import settings

UNSET = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
CHOSEN = "spark.sql.shuffle.partitions"


def test_defaults_do_not_override_user_config(spark):
    user_value = spark.conf.get(CHOSEN)
    with default_settings(spark, {UNSET: "1k", CHOSEN: "999"}):
        assert (spark.conf.get(UNSET), spark.conf.get(CHOSEN)) == ("1k", user_value)
    assert (spark.conf.get(UNSET, None), spark.conf.get(CHOSEN)) == (None, user_value)


def test_default_stays_set_until_last_overlapping_context_exits(spark):
    first_context = default_settings(spark, {UNSET: "1k"})
    first_context.__enter__()
    with default_settings(spark, {UNSET: "1k"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(UNSET) == "1k"
    assert spark.conf.get(UNSET, None) is None


@pytest.mark.parametrize(
    "limit", [{"maxPartitionBytes": "6k"}, {"openCostInBytes": "1"}]
)
def test_smaller_splits_apply_only_to_cloned_session(spark, tmp_path, limit):
    (tmp_path / "lines.txt").write_text(
        "ab\n" * 24 * 1024 * spark.sparkContext.defaultParallelism
    )
    with settings(
        spark,
        {f"spark.sql.files.{name}": value for name, value in limit.items()}
        | {CHOSEN: "5"},
    ):
        clone = with_smaller_splits(spark, 3)
        base_splits, clone_splits = (
            session.read.text(str(tmp_path)).rdd.getNumPartitions()
            for session in (spark, clone)
        )
    assert clone_splits == 3 * base_splits
    assert clone.conf.get(CHOSEN) == "5"


def test_persisted_unpersists_on_error(spark):
    with pytest.raises(KeyError), persisted(spark.range(3)) as df:
        assert df.is_cached
        raise KeyError
    assert not df.is_cached


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 1, 2]
    ) == [30, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])

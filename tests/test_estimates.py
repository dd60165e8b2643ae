"""Tests that compare sketches, samples and other approximate results with exact values."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from playtally.analytics import experiments, sketches
from playtally.analytics import queries as analytics
from playtally.definitions import definition_sql
from playtally.plans.publish import approx_active_users
from playtally.quality import queries as quality
from playtally.sources.schema import (
    EXPERIMENT_ASSIGNMENTS,
    GAME_EVENTS,
    PURCHASES,
    WAREHOUSE_TABLES,
)
from playtally.sources.tables import conform_to_schema, load
from playtally.streaming.audience import stream_active_users
from tests.support import assert_rows_equal, exact_page_rank, run_sql


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_within_five_percent(spark, data_dir, tmp_path):
    count_sql = (
        "SELECT count(DISTINCT player_id) FROM sessions WHERE session_start_utc::DATE"
    )
    exact = {
        (grain, period): n
        for grain, period, n in run_sql(data_dir, definition_sql(stream_active_users))
    }
    exact["total", "all"] = run_sql(data_dir, f"{count_sql} IS NOT NULL")[0][0]
    estimates = {
        (grain, period): n
        for grain, period, n in approx_active_users(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)

    sketches_df = spark.read.parquet(f"{tmp_path}/daily_player_sketches.parquet")
    range_estimate = sketches.approx_active_between(
        sketches_df, date(2025, 1, 2), date(2025, 1, 31)
    ).first()
    assert range_estimate == pytest.approx(
        run_sql(data_dir, f"{count_sql} BETWEEN '2025-01-02' AND '2025-01-31'")[0],
        rel=0.05,
    )


def test_session_length_quantiles_have_bounded_rank_error(spark, data_dir):
    durations_sql = """
        SELECT strftime(session_start_utc, '%Y-%m'), platform, list(duration_sec ORDER BY duration_sec)
        FROM (FROM sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) = 1)
        WHERE player_id IS NOT NULL AND session_start_utc IS NOT NULL AND duration_sec > 0
        GROUP BY ALL
    """
    exact = {
        (month, platform): durations
        for month, platform, durations in run_sql(data_dir, durations_sql)
    }
    for month, platform, count, *quantiles in analytics.approx_session_lengths(
        spark, data_dir
    ).collect():
        durations = exact.pop((month, platform))
        assert count == len(durations)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )
    assert not exact


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    player_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    events_df = spark.range(300_000).selectExpr(
        f"{player_id_expr} AS player_id",
        "TIMESTAMP_NTZ '2025-01-31 23:59:59' AS received_at",
    )
    exact = dict(
        events_df.filter("player_id IN (-1, -3)").groupBy("player_id").count().collect()
    )
    heavy_hitters = sketches.approx_heavy_players(
        conform_to_schema(events_df, GAME_EVENTS)
    ).collect()
    assert {row.player_id: row.row_estimate for row in heavy_hitters} == pytest.approx(
        exact, abs=750
    )
    assert {(row.month, row.month_rows) for row in heavy_hitters} == {
        ("2025-01", 300_000)
    }


def test_monthly_heavy_hitters_are_within_error_bounds(spark, data_dir):
    shares_sql = """
        SELECT strftime(received_at, '%Y-%m') AS month, player_id, count(*) / sum(count(*)) OVER (PARTITION BY month)
        FROM game_events WHERE player_id IS NOT NULL GROUP BY month, player_id
    """
    exact = {
        (month, player): share for month, player, share in run_sql(data_dir, shares_sql)
    }
    estimates = {
        (month, player): n / total
        for month, player, n, total in analytics.approx_heavy_players(
            spark, data_dir
        ).collect()
    }
    assert {key for key, share in exact.items() if share >= 0.01} <= estimates.keys()
    assert all(
        exact[key] >= 0.005 and abs(share - exact[key]) <= 0.005
        for key, share in estimates.items()
    )


def test_column_profile_has_exact_row_and_null_counts_and_approx_distinct_counts(
    spark, data_dir
):
    profiles = {
        (row.table_name, row.column_name): row
        for row in quality.approx_column_profile(spark, data_dir).collect()
    }
    for table in WAREHOUSE_TABLES:
        count_exprs = ", ".join(
            f"[count(*), count(*) - count({name}), count(DISTINCT {name})]"
            for name in table.columns
        )
        for name, (row_count, null_count, distinct_count) in zip(
            table.columns,
            run_sql(data_dir, f"SELECT {count_exprs} FROM {table.name}")[0],
        ):
            profile = profiles.pop((table.name, name))
            assert (profile.row_count, profile.null_count) == (row_count, null_count)
            assert profile.distinct_estimate == pytest.approx(distinct_count, rel=0.05)
    assert not profiles


def test_bootstrap_intervals_match_normal_approximation(spark, data_dir):
    exact = {
        row[:2]: row[2:6]
        for row in run_sql(data_dir, definition_sql(analytics.ab_revenue_comparison))
    }
    intervals = analytics.ab_revenue_bootstrap(spark, data_dir).collect()
    assert {row[:2] for row in intervals} == exact.keys()
    for row in intervals:
        players, payers, mean, stddev = exact[row[:2]]
        assert (row.players, row.mean_eur) == (players, pytest.approx(mean))
        assert row.low_eur <= row.mean_eur <= row.high_eur
        if payers >= 100:
            assert row.high_eur - row.low_eur == pytest.approx(
                3.92 * stddev / math.sqrt(players), rel=0.1
            )
    repartitioned_dfs = (
        df.repartition(5)
        for df in load(spark, data_dir, PURCHASES, EXPERIMENT_ASSIGNMENTS)
    )
    assert_rows_equal(experiments.ab_revenue_bootstrap(*repartitioned_dfs), intervals)


def test_transfer_rank_is_within_one_percent_of_exact_page_rank(spark, data_dir):
    transfers = run_sql(
        data_dir,
        """
        SELECT source, team_id, count(*)
        FROM (
            SELECT team_id, lag(team_id) OVER (PARTITION BY player_id ORDER BY joined_at_utc, membership_id) AS source
            FROM team_memberships JOIN teams USING (team_id)
        )
        WHERE source <> team_id
        GROUP BY ALL
        """,
    )
    exact = exact_page_rank(
        [team for (team,) in run_sql(data_dir, "SELECT team_id FROM teams")], transfers
    )
    ranked_teams = analytics.team_transfer_rank(spark, data_dir).collect()
    assert {row.team_id: row.score for row in ranked_teams} == pytest.approx(
        exact, rel=0.01
    )
    for row in ranked_teams:
        assert row.transfers_in == sum(
            count for _, target, count in transfers if target == row.team_id
        )
        assert row.transfers_out == sum(
            count for source, _, count in transfers if source == row.team_id
        )


def test_daily_sample_fills_quota_uniformly_from_eligible_players(spark, data_dir):
    eligible = set(run_sql(data_dir, definition_sql(analytics.eligible_players)))
    pool_sizes = Counter(day for day, _ in eligible)
    quotas = Counter(
        {
            date.fromisoformat(day): 2 * n
            for day, n in run_sql(data_dir, definition_sql(analytics.dau))
        }
    )
    sample = analytics.sample_daily_players(spark, data_dir).collect()
    assert {row[:2] for row in sample} <= eligible
    assert (
        Counter(day for day, _ in {row[:2] for row in sample})
        == Counter(row.day for row in sample)
        == pool_sizes & quotas
    )
    assert all(
        (row.pool_size, row.quota) == (pool_sizes[row.day], quotas[row.day])
        for row in sample
    )

    median_id = statistics.median(player for _, player in eligible)
    probabilities = [
        min(quotas[day] / pool_sizes[day], 1)
        for day, player in eligible
        if player < median_id
    ]
    stddev = math.sqrt(sum(p * (1 - p) for p in probabilities))
    assert sum(row.player_id < median_id for row in sample) == pytest.approx(
        sum(probabilities), abs=4 * stddev
    )

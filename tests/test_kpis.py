"""Tests for the core KPIs, using a small dataset with hand-computed expected values."""

from datetime import date

import pytest

from playtally.analytics import audience, dashboard, queries, retention
from playtally.plans.publish import build_dashboard
from playtally.sources.schema import EXPERIMENT_ASSIGNMENTS, PLAYERS, SESSIONS
from playtally.sources.tables import load
from tests.support import assert_rows_equal, make_df, write_data_set

SESSION_STARTS = {
    1: [
        "2024-12-31 10:00",
        "2025-01-01 09:00",
        "2025-01-01 20:00",
        "2025-01-07 12:00",
        "2025-01-30 12:00",
    ],
    2: ["2024-12-31 23:59:59"],
    3: ["2025-01-05 23:00", "2025-01-06 00:00", "2025-02-04 08:00"],
    4: ["2025-01-06 18:00", "2025-01-08 18:00"],
    6: ["2025-01-01 15:00"],
}
VARIANTS = {1: "Control", 2: "Control", 3: "A", 4: "A", 5: "B"}
PURCHASES = [
    (1, "2025-01-01 09:05", 199, 1),
    (1, "2025-01-01 20:10", 1999, 3),
    (3, "2025-01-06 00:05", 499, 1),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    starts = [
        (player, start)
        for player, player_starts in SESSION_STARTS.items()
        for start in player_starts
    ]
    return write_data_set(
        tmp_path_factory.mktemp("kpis"),
        sessions=[
            {"session_id": i, "player_id": player, "session_start_utc": start}
            for i, (player, start) in enumerate(starts)
        ],
        experiment_assignments=[
            {"experiment_name": "exp", "player_id": player, "variant": variant}
            for player, variant in VARIANTS.items()
        ],
        purchases=[
            {
                "purchase_id": i,
                "player_id": player,
                "purchase_time_utc": time,
                "price_eur": cents,
                "quantity": quantity,
            }
            for i, (player, time, cents, quantity) in enumerate(PURCHASES)
        ],
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_dau_lists_only_active_days_in_order(spark, data_dir):
    assert collect_tuples(queries.dau(spark, data_dir)) == [
        ("2024-12-31", 2),
        ("2025-01-01", 2),
        ("2025-01-05", 1),
        ("2025-01-06", 2),
        ("2025-01-07", 1),
        ("2025-01-08", 1),
        ("2025-01-30", 1),
        ("2025-02-04", 1),
    ]


def test_wau_splits_week_at_year_boundary(spark, data_dir):
    expected = [
        ("2024-53", 2),
        ("2025-00", 3),
        ("2025-01", 3),
        ("2025-04", 1),
        ("2025-05", 1),
    ]
    assert collect_tuples(queries.wau(spark, data_dir)) == expected


def test_mau_includes_month_names(spark, data_dir):
    expected = [("2024-12", 2, "Dec"), ("2025-01", 4, "Jan"), ("2025-02", 1, "Feb")]
    assert collect_tuples(queries.mau(spark, data_dir)) == expected


def test_revenue_ignores_quantity(spark, data_dir):
    assert collect_tuples(queries.daily_revenue(spark, data_dir)) == [
        ("2025-01-01", 21.98),
        ("2025-01-06", 4.99),
    ]


def test_cohorts_require_assignment_and_session(spark, data_dir):
    assert {
        row.player_id for row in queries.experiment_cohorts(spark, data_dir).collect()
    } == {1, 2, 3, 4}
    assert queries.cohort_activity(spark, data_dir).count() == 11


def test_session_retention_counts_sessions(spark, data_dir):
    assert collect_tuples(queries.ab_session_retention(spark, data_dir)) == [
        ("exp", "A", "2025-01-05", 3, 1, 0, 1, 1 / 3, 0.0, 1 / 3),
        ("exp", "A", "2025-01-06", 2, 0, 0, 0, 0.0, 0.0, 0.0),
        ("exp", "Control", "2024-12-31", 6, 2, 1, 1, 1 / 3, 1 / 6, 1 / 6),
    ]


def test_player_retention_counts_players(spark, data_dir):
    assert collect_tuples(queries.ab_player_retention(spark, data_dir)) == [
        ("exp", "A", "2025-01-05", 1, 1, 0, 1, 1.0, 0.0, 1.0),
        ("exp", "A", "2025-01-06", 1, 0, 0, 0, 0.0, 0.0, 0.0),
        ("exp", "Control", "2024-12-31", 2, 1, 1, 1, 0.5, 0.5, 0.5),
    ]


def test_retention_supports_custom_horizons(spark, data_dir):
    rates = retention.ab_player_retention(
        *load(spark, data_dir, SESSIONS, EXPERIMENT_ASSIGNMENTS), horizons=[2]
    )
    assert [row.d2_retention for row in rates.collect()] == [0.0, 1.0, 0.0]


def test_variant_mean_is_unweighted_and_case_insensitive(spark, data_dir):
    assert_rows_equal(
        queries.avg_d1_by_variant(spark, data_dir),
        [("control", 1 / 3), ("A", 1 / 6), ("B", None)],
    )
    control_df = dashboard.avg_d1_by_variant(
        queries.ab_session_retention(spark, data_dir), ["CONTROL"]
    )
    assert_rows_equal(control_df, [("CONTROL", 1 / 3)])


def test_dashboard_separates_same_month_in_different_years(spark, tmp_path):
    starts = ["2026-01-05", "2025-01-05", "2025-01-06", "2025-04-01"]
    sessions = [
        {"session_id": i, "player_id": i, "session_start_utc": start}
        for i, start in enumerate(starts)
    ]
    mau_df = build_dashboard(spark, write_data_set(tmp_path, sessions=sessions)).filter(
        "chart = 'MAU'"
    )
    assert_rows_equal(
        mau_df, [("MAU", 1, "Jan", 2.0), ("MAU", 2, "Apr", 1.0), ("MAU", 3, "Jan", 1.0)]
    )


def test_player_churns_after_thirty_inactive_days(spark):
    signups = {1: "2025-05-30", 2: "2025-05-31", 3: "2025-06-30"}
    players = make_df(
        spark,
        PLAYERS,
        [
            {"player_id": player, "created_at_utc": day}
            for player, day in signups.items()
        ],
    )
    eligible = audience.eligible_players(
        players, make_df(spark, SESSIONS, []), start=date(2025, 5, 1), days=60
    )
    assert_rows_equal(eligible.groupBy("player_id").count(), [(1, 1), (2, 30)])

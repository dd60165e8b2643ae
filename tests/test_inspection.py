"""Tests for table inspection and column profiling."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtally.quality.profiling import exact_column_profile
from playtally.quality.queries import inspect_tables, sample_rows, table_counts
from playtally.sources.schema import TABLES
from tests.support import assert_rows_equal, write_data_set


def test_inspect_tables_reports_constraints_row_count_and_sample_values(
    spark, tmp_path
):
    assignment = {
        "experiment_name": "exp",
        "player_id": 7,
        "assigned_at_utc": "2025-03-09 02:30",
    }
    report = inspect_tables(
        spark, write_data_set(tmp_path, experiment_assignments=[assignment] * 2)
    ).collect()
    assert [row[1:] for row in report[:5]] == [
        (0, "experiment_name", "string", True, None, 1, 2, "exp"),
        (1, "player_id", "bigint", True, None, 2, 2, "7"),
        (2, "variant", "string", True, None, 0, 2, None),
        (
            3,
            "assigned_at_utc",
            "timestamp_ntz",
            True,
            None,
            0,
            2,
            "2025-03-09 02:30:00",
        ),
        (0, "event_id", "bigint", True, None, 1, 0, None),
    ]
    defaults = [
        (row.table_name, row.column_name, row.default_value)
        for row in report
        if row.default_value
    ]
    assert defaults == [
        ("purchases", "quantity", "1"),
        ("team_memberships", "is_leader", "0"),
    ]


def test_sample_data_matches_declared_schemas_in_table_name_order(spark, sample_dir):
    actual = [
        (row.table_name, row.column_name, row.data_type)
        for row in inspect_tables(spark, sample_dir).collect()
    ]
    assert actual == [
        (name, *column)
        for name in sorted(TABLES)
        for column in TABLES[name].columns.items()
    ]


def test_infers_stored_schema_and_optionally_lists_undeclared_tables(spark, tmp_path):
    pq.write_table(
        pa.table({"team_id": [1], "odd `name`.x": [0.5]}), tmp_path / "teams.parquet"
    )
    (tmp_path / "extra.csv").write_text("a\n1\n2\n")
    columns_df = inspect_tables(spark, str(tmp_path)).select(
        "column_name", "data_type", "sample_value"
    )
    assert_rows_equal(
        columns_df, [("team_id", "bigint", "1"), ("odd `name`.x", "double", "0.5")]
    )
    assert_rows_equal(
        table_counts(spark, str(tmp_path), undeclared=True),
        [("extra", 2), ("teams", 1)],
    )


def test_sample_rows_returns_first_row_in_sort_order_and_skips_empty_tables(
    spark, tmp_path
):
    lines = [
        {"line_id": 10, "feed": "a"},
        {"line_id": 9, "feed": "c"},
        {"line_id": 9, "feed": "b", "line_text": ""},
    ]
    sample_df = sample_rows(spark, write_data_set(tmp_path, landing_lines=lines))
    expected_values = [
        ("line_id", "9"),
        ("feed", "b"),
        ("file_name", None),
        ("line_text", ""),
    ]
    assert_rows_equal(
        sample_df, [("landing_lines", *value) for value in expected_values]
    )


def test_inspect_tables_is_empty_for_empty_dir_and_raises_for_missing_dir(
    spark, tmp_path
):
    assert inspect_tables(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        inspect_tables(spark, str(tmp_path / "missing"))


def test_exact_profile_counts_integers_and_timestamps_without_casting_to_string(spark):
    df = spark.range(6).selectExpr(
        "nullif(id % 3, 0) AS number",
        "TIMESTAMP_NTZ '2025-03-09 02:30:00' + INTERVAL '0.000001' SECOND * nullif(id, 5) AS time",
        "get(array('', '霧🎁', '霧🎁'), int(id)) AS text",
        "id > 2 AS flag",
    )
    profile_df = exact_column_profile(df.localCheckpoint())
    assert not re.search(
        r"cast\((number|time)#\w+ as string",
        profile_df._jdf.queryExecution().optimizedPlan().toString(),
    )
    expected = [
        ("number", 6, 2, 2, None),
        ("time", 6, 1, 5, None),
        ("text", 6, 3, 2, 4),
        ("flag", 6, 0, 2, None),
    ]
    assert_rows_equal(profile_df, expected)


def test_exact_profile_scans_once_and_distinguishes_nulls_from_zeros_and_empty_strings(
    spark, tmp_path
):
    values = {
        "number": pa.array([0, 0, None, -1, 2**63 - 1], pa.int64()),
        "time": pa.array([0, 0, None, -(2**63), 2**63 - 1], pa.timestamp("us")),
        "text": ["", "", None, "0", " "],
        "odd `name`.x": pa.nulls(5, pa.string()),
    }
    pq.write_table(pa.table(values), tmp_path / "values.parquet")
    df = spark.read.parquet(str(tmp_path / "values.parquet"))
    profile_df = exact_column_profile(df)
    assert (
        profile_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 1
    )
    expected = [
        ("number", 5, 1, 3, None),
        ("time", 5, 1, 3, None),
        ("text", 5, 1, 3, 2),
        ("odd `name`.x", 5, 5, 0, 0),
    ]
    assert_rows_equal(profile_df, expected)
    expected_empty = [
        (name, 0, 0, 0, None if length is None else 0) for name, *_, length in expected
    ]
    assert_rows_equal(exact_column_profile(df.limit(0)), expected_empty)

"""Tests for the command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from playtally.catalog import JOBS
from playtally.cli import build_parser, main
from tests.support import assert_matches_sql_definition

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_prints_report(awkward_dir, capsys):
    main(["mau", awkward_dir])
    assert "2024-12" in capsys.readouterr().out


def test_save_writes_result_and_refuses_to_overwrite(spark, awkward_dir, tmp_path):
    args = ["dau", awkward_dir, "--save", str(tmp_path / "dau")]
    main(args)
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "dau")), JOBS["dau"], awkward_dir
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)


def test_passes_options_to_job(spark, awkward_dir, tmp_path):
    main(
        [
            "assign_variants",
            awkward_dir,
            str(tmp_path),
            "--experiment",
            "colours",
            "--weights",
            '{"red": 1}',
        ]
    )
    assignments_df = spark.read.parquet(f"{tmp_path}/experiment_assignments.parquet")
    assert assignments_df.select("experiment_name", "variant").distinct().collect() == [
        ("colours", "red")
    ]


def test_streaming_job_accepts_files_per_batch(awkward_dir, tmp_path, capsys):
    main(["stream_active_users", awkward_dir, str(tmp_path), "--files-per-batch", "1"])
    assert "active_players" in capsys.readouterr().out


def test_export_job_requires_output_dir(awkward_dir):
    with pytest.raises(SystemExit):
        main(["export_kpis", awkward_dir])


def test_missing_table_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="No table sessions"):
        main(["dau", str(tmp_path)])

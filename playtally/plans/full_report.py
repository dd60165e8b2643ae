"""Resumable end-to-end pipeline from raw tables to dashboard data."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics.dashboard import monthly_overview
from playtally.plans.publish import read_kpis, write_dashboard, write_kpis
from playtally.plans.warehouse import load_warehouse
from playtally.quality.queries import inspect_tables
from playtally.sources import files
from playtally.sources.progress import ProgressTracker
from playtally.sources.tables import open_source_and_target

log = logging.getLogger(__name__)


def run_full_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fresh: bool = False,
) -> DataFrame:
    """Load and inspect the warehouse, export the KPIs, build the dashboard, and return a monthly overview.

    The stages write `warehouse` and `load_summary.parquet`, `inspection.parquet`, `kpis` and `dashboard`, each
    reading only the output of earlier stages. If the last run on the same input was interrupted, its completed
    stages are skipped. After a complete run, or with `fresh`, all outputs are overwritten.
    """
    _, target = open_source_and_target(spark, data_dir, output_dir)
    warehouse = target.within("warehouse")
    kpis = target.within("kpis")
    stages = {
        "load": lambda: target.save(
            load_warehouse(spark, data_dir, warehouse.folder), "load_summary"
        ),
        "inspect": lambda: target.save(
            inspect_tables(spark, warehouse.folder), "inspection"
        ),
        "export": lambda: write_kpis(warehouse, kpis),
        "dashboard": lambda: write_dashboard(
            read_kpis(kpis), target.within("dashboard")
        ),
    }

    progress = ProgressTracker(spark, target.location("report", "progress"))
    input_path = files.qualify_path(spark, data_dir)
    run_id = progress.stamp_of("start")
    if (
        fresh
        or not run_id
        or run_id.rpartition(" ")[0] != input_path
        or progress.is_done("dashboard", run_id)
    ):
        run_id = f"{input_path} {uuid4().hex}"
        progress.mark_done("start", run_id)
    for name, stage in stages.items():
        if progress.is_done(name, run_id):
            log.info("Skipping the stage %s, which the stopped run finished", name)
            continue
        log.info("Running the stage %s", name)
        stage()
        progress.mark_done(name, run_id)
    return monthly_overview(read_kpis(kpis))

"""Registry of reports and jobs that can be run by name. Each takes a SparkSession and an input directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playtally.analytics import queries as analytics_queries
from playtally.analytics import ranges
from playtally.models import (
    anomalies,
    forecast,
    offers,
    predictions,
    segments,
    triage,
    uplift,
)
from playtally.plans import (
    build,
    dumps,
    erasure,
    erasure_audit,
    export,
    full_report,
    incremental,
    ingest,
    publish,
    refresh,
    timeline,
    upkeep,
    warehouse,
)
from playtally.quality import queries as quality_queries
from playtally.streaming import audience, bursts, events, revenue

_MODULES = (
    analytics_queries,
    quality_queries,
    *(
        warehouse,
        build,
        ingest,
        export,
        publish,
        full_report,
        incremental,
        refresh,
        upkeep,
        timeline,
    ),
    *(audience, revenue, events, bursts),
    *(predictions, segments, offers, forecast, anomalies, triage, uplift),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

# These jobs read a dump, a warehouse or published datasets instead of raw telemetry.
FOLLOW_UP_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        *(dumps.import_database_dump, dumps.import_events_file),
        *(
            erasure.erase_players,
            upkeep.erase_reviewed_accounts,
            erasure_audit.audit_erasure,
        ),
        *(ranges.date_range_report, publish.render_dashboard, timeline.player_history),
    )
}

"""Load raw telemetry into warehouse tables, enforcing all declared constraints and recording every rejected row."""

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from playtally.functions.clock import to_micros
from playtally.functions.columns import (
    fingerprint,
    all_not_null,
    record,
    explode_records,
)
from playtally.operators.facts import upload_order
from playtally.operators.frames import union_by_name
from playtally.operators.joins import (
    flag_possible_matches,
    lookup_join,
    split_by_keys_or_flag,
)
from playtally.quality.constraints import find_orphan_keys
from playtally.session import run_concurrently
from playtally.sources.schema import (
    EXPERIMENT_ASSIGNMENTS,
    SESSIONS,
    TEAM_MEMBERSHIPS,
    WAREHOUSE_TABLES,
    Table,
)
from playtally.sources.scratch import materialize, temporary_table
from playtally.sources.tables import open_source_and_target
from playtally.sources.tombstones import Tombstones

# Load outcomes in priority order. Each row is assigned the first one that applies.
MISSING_REQUIRED = "missing_required"
DUPLICATE_KEY = "duplicate_key"
ORPHAN = "orphan"
EXTRA_LEADER = "extra_leader"
LOADED = "loaded"
OUTCOMES = (MISSING_REQUIRED, DUPLICATE_KEY, ORPHAN, EXTRA_LEADER, LOADED)

# Labels that `count_keys` uses for primary key counts and the total row count, alongside the foreign key names.
_KEY, _ROWS = "key_number", "rows"


def load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the seven warehouse tables from raw data and return each table's row counts by outcome.

    Foreign keys are validated against the loaded parent tables, so rejections cascade. Rejected rows are written to
    `quarantine/<table>.parquet` with their `outcome`; exact duplicates are stored once, with a `row_count`.
    Rows of accounts erased from this warehouse are filtered out first and are neither counted nor quarantined.
    """
    source, target = open_source_and_target(spark, data_dir, output_dir)
    raw_dfs = {
        name: Tombstones(target).screen(df)
        for name, df in source.read_all(WAREHOUSE_TABLES).items()
    }
    futures: dict[str, Future[tuple[DataFrame, DataFrame]]] = {}

    def load_table(table: Table) -> tuple[DataFrame, DataFrame]:
        """Write a table and its quarantine, and return the loaded rows and the row count reconciliation."""
        with temporary_table(
            count_keys(raw_dfs[table.name], table), partition_by="counted"
        ) as key_counts:
            input_count = sum(
                row["count"] for row in _select_key_counts(key_counts, _ROWS).collect()
            )
            orphan_keys = {}
            for column, parent_name in table.parents.items():
                parent_df, _ = futures[parent_name].result()
                orphan_keys[column] = materialize(
                    find_orphan_keys(
                        _select_key_counts(key_counts, column), column, parent_df
                    )
                )
            candidates_df, valid_df = split_reject_candidates(
                raw_dfs[table.name],
                table,
                _select_key_counts(key_counts, _KEY),
                orphan_keys,
            )
            candidates_df = materialize(candidates_df)
            versions = materialize(row_versions(candidates_df, table))
            outcomes_df = classify_versions(
                versions,
                materialize(find_conflicting_keys(versions, table)),
                table,
                orphan_keys,
            )
            accepted_df, rejected_df = split_by_outcome(
                candidates_df, table, outcomes_df
            )
            target.write(valid_df.union(accepted_df), table)
        loaded_df = target.read(table)
        return loaded_df, _reconcile_row_counts(
            table,
            input_count,
            loaded_df,
            target.quarantine.save(rejected_df, table.name),
        )

    # Load tables concurrently, so a table's keys are counted while its parents are still being written.
    with ThreadPoolExecutor(len(WAREHOUSE_TABLES)) as pool:
        for table in WAREHOUSE_TABLES:
            futures[table.name] = pool.submit(
                inheritable_thread_target(spark)(load_table), table
            )
    return union_by_name(
        summary_df for _, summary_df in map(Future.result, futures.values())
    )


def count_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Count rows per duplicate primary key, per foreign key value and in total, in a single scan.

    `counted` labels each `value`: "key_number", the name of a foreign key column, or "rows" for the total (null value).
    """
    key_exprs = {
        _ROWS: lit(None),
        _KEY: _numeric_key(table),
        **{name: col(name) for name in table.parents},
    }
    exploded_df = rows.select(
        posexplode(array(*key_exprs.values())).alias("place", "value")
    )
    counts = (
        exploded_df.groupBy("place", "value")
        .count()
        .withColumn("counted", get(lit(list(key_exprs)), "place"))
    )
    return counts.filter((col("counted") != _KEY) | (col("count") > 1)).drop("place")


def split_reject_candidates(
    rows: DataFrame,
    table: Table,
    duplicate_keys: DataFrame,
    orphan_keys: dict[str, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into candidates for rejection and rows known to be valid.

    The candidates include every row they could conflict with, so they can be validated independently of the rest.

    Args:
        duplicate_keys: The `key_number` of each primary key that occurs more than once.
        orphan_keys: For each foreign key column, the values missing from the loaded parent table.
    """
    is_candidate = ~all_not_null(*table.required) | col("may_be_orphan")
    if table is TEAM_MEMBERSHIPS:
        is_candidate |= col("is_leader") == 1
    flagged_df = flag_possible_matches(
        rows.select("*", _numeric_key(table)), orphan_keys, "may_be_orphan"
    )
    candidates_df, valid_df = split_by_keys_or_flag(
        flagged_df, duplicate_keys, _KEY, is_candidate
    )
    return candidates_df.select(*table.columns), valid_df.select(*table.columns)


def row_versions(rows: DataFrame, table: Table) -> DataFrame:
    """Return the `content` hash, the columns needed for validation and the `row_count` of each distinct row.

    All outcomes are computed on this narrow projection, regardless of how wide the source table is.
    """
    keys = dict.fromkeys(
        (
            *table.primary_key,
            *table.parents,
            *(["is_leader"] if table is TEAM_MEMBERSHIPS else []),
        )
    )
    initial_outcome = (
        when(all_not_null(*table.required), LOADED)
        .otherwise(MISSING_REQUIRED)
        .alias("outcome")
    )
    projected_df = rows.select(
        *keys,
        _content_hash(table).alias("content"),
        _precedence(table).alias("precedence"),
        initial_outcome,
    )
    return projected_df.groupBy(*projected_df.columns).agg(
        count("*").alias("row_count")
    )


def find_conflicting_keys(versions: DataFrame, table: Table) -> DataFrame:
    """Return primary keys with multiple `row_versions` that pass the null check, with the lowest rank as `best`."""
    by_key = versions.filter(_is_loaded()).groupBy(*table.primary_key)
    return (
        by_key.agg(F.min(_version_rank()).alias("best"), count("*").alias("rivals"))
        .filter("rivals > 1")
        .drop("rivals")
    )


def classify_versions(
    versions: DataFrame,
    conflicting_keys: DataFrame,
    table: Table,
    orphan_keys: dict[str, DataFrame],
) -> DataFrame:
    """Validate `row_versions` and return the primary key, `content`, `outcome` and `row_count` of each.

    Args:
        conflicting_keys: The result of `find_conflicting_keys` for `versions`.
        orphan_keys: For each foreign key column, the values missing from the loaded parent table.
    """
    classified_df = _mark_rejected(
        lookup_join(versions, conflicting_keys, table.primary_key, "left"),
        _version_rank() > col("best"),
        DUPLICATE_KEY,
    )
    for column, keys_df in orphan_keys.items():
        classified_df = lookup_join(
            classified_df,
            keys_df.withColumn("is_unknown", lit(True)),
            column,
            "left",
            skewed_like=versions,
        )
        classified_df = _mark_rejected(classified_df, col("is_unknown"), ORPHAN).drop(
            "is_unknown"
        )
    if table is TEAM_MEMBERSHIPS:
        classified_df = _reject_extra_leaders(classified_df, versions)
    return classified_df.select(*table.primary_key, "content", "outcome", "row_count")


def split_by_outcome(
    rows: DataFrame, table: Table, outcomes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to load, and the rejected rows with their `outcome` and `row_count`.

    A single shuffle of the rows serves both the deduplication and the join to their outcomes.
    """
    deduplicated_df = rows.select(
        *table.columns, _content_hash(table).alias("content")
    ).dropDuplicates(["content"])
    classified_df = deduplicated_df.join(
        outcomes_df.filter(_is_rejected_or_duplicated()).drop(*table.primary_key),
        "content",
        "left",
    )
    classified_df = materialize(
        classified_df.fillna({"outcome": LOADED, "row_count": 1})
    )
    loaded_df = classified_df.filter(_is_loaded()).select(*table.columns)

    # Only one copy of the version kept for a key reaches the later checks; the other copies count as duplicates.
    duplicate_count = when(
        col("outcome").isin(MISSING_REQUIRED, DUPLICATE_KEY), 0
    ).otherwise(col("row_count") - 1)
    outcome_counts = [
        record(outcome=col("outcome"), row_count=col("row_count") - duplicate_count),
        record(outcome=DUPLICATE_KEY, row_count=duplicate_count),
    ]
    return loaded_df, classified_df.select(
        *table.columns, explode_records(outcome_counts)
    ).filter(~_is_loaded() & (col("row_count") > 0))


def _is_loaded() -> Column:
    return col("outcome") == LOADED


def _is_rejected_or_duplicated() -> Column:
    return ~_is_loaded() | (col("row_count") > 1)


def _select_key_counts(key_counts: DataFrame, name: str) -> DataFrame:
    return key_counts.filter(col("counted") == name).select(
        col("value").alias(name), "count"
    )


def _numeric_key(table: Table) -> Column:
    """Return a single-column primary key as is, or hash a composite one. Collisions only cause extra validation."""
    key = table.primary_key
    return (col(*key) if len(key) == 1 else xxhash64(*key)).alias(_KEY)


def _version_rank() -> Column:
    return struct("precedence", "content")


def _content_hash(table: Table) -> Column:
    """Return a 128-bit row hash, wide enough to make collisions negligible even for trillions of rows."""
    return record(
        high=fingerprint(table.columns), low=fingerprint(table.columns, seed=1)
    )


def _mark_rejected(judged: DataFrame, condition: Column, outcome: str) -> DataFrame:
    return judged.withColumn(
        "outcome", when(_is_loaded() & condition, outcome).otherwise(col("outcome"))
    )


def _precedence(table: Table) -> Column:
    """Return the sort key for rows that share a primary key. The lowest is kept, and the row hash breaks ties."""
    if table is SESSIONS:
        return -to_micros(upload_order())
    if table is EXPERIMENT_ASSIGNMENTS:
        return struct("assigned_at_utc", "variant")
    return lit(False)


def _reject_extra_leaders(judged: DataFrame, rows: DataFrame) -> DataFrame:
    is_valid_leader = _is_loaded() & (col("is_leader") == 1)
    first_leaders = (
        judged.filter(is_valid_leader)
        .groupBy("team_id")
        .agg(F.min("membership_id").alias("first_leader"))
    )
    joined_df = lookup_join(
        judged, materialize(first_leaders), "team_id", "left", skewed_like=rows
    )
    return _mark_rejected(
        joined_df, is_valid_leader & expr("membership_id > first_leader"), EXTRA_LEADER
    ).drop("first_leader")


def _reconcile_row_counts(
    table: Table, input_count: int, loaded_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return one row with the input row count and per-outcome counts from the written table and its quarantine."""
    loaded_outcomes = loaded_df.selectExpr(f"'{LOADED}' AS outcome", "1L AS row_count")
    outcomes_df = union_by_name(
        [loaded_outcomes, rejected_df.select("outcome", "row_count")]
    )
    count_exprs = (
        f"coalesce(sum(row_count) FILTER (WHERE outcome = '{name}'), 0) AS {name}"
        for name in OUTCOMES
    )
    return outcomes_df.selectExpr(
        f"'{table.name}' AS table_name", f"{input_count}L AS rows_in", *count_exprs
    )

"""Checks for violations of a table's declared constraints, which file storage does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnotnull, lit

from playtally.functions.columns import fingerprint
from playtally.operators.joins import lookup_join
from playtally.sources.schema import Table
from playtally.sources.scratch import materialize


def _table_name(table: Table) -> Column:
    return lit(table.name).alias("table_name")


def _row_key(table: Table) -> Column:
    """Return the primary key as a pipe-delimited string."""
    return concat_ws("|", *table.primary_key).alias("row_key")


def find_null_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the required columns that contain nulls, with their null counts."""
    null_counts = df.selectExpr(
        *(f"count(*) - count({name}) AS {name}" for name in table.required)
    )
    return null_counts.unpivot(
        _table_name(table), list(table.required), "column_name", "null_count"
    ).filter("null_count > 0")


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return duplicate primary keys. `distinct_rows` is 1 for exact duplicates and higher for conflicting rows.

    Rows that share a key are compared by a 128-bit hash to avoid shuffling full rows.
    """
    return (
        df.groupBy(
            *table.primary_key, *(fingerprint(df.columns, seed) for seed in (0, 1))
        )
        .count()
        .groupBy(*table.primary_key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .select(_table_name(table), _row_key(table), "row_count", "distinct_rows")
    )


def find_orphan_keys(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of the foreign key `column` that are missing from `parent_df`."""
    referenced_keys = df.select(column).filter(isnotnull(column)).distinct()
    return referenced_keys.join(
        parent_df.select(column).distinct(), column, "left_anti"
    )


def find_orphan_rows(
    df: DataFrame, table: Table, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return rows whose foreign key is missing from `parent_df`.

    There are usually few orphan keys, in which case the lookup does not shuffle the child rows.
    """
    child_df = df.filter(isnotnull(column)).select(
        *dict.fromkeys((*table.primary_key, column))
    )
    return (
        lookup_join(
            child_df,
            materialize(find_orphan_keys(df, column, parent_df)),
            column,
            "left_semi",
        )
        .withColumns({"column_name": lit(column), "missing_id": col(column)})
        .groupBy(_table_name(table), "column_name", _row_key(table), "missing_id")
        .agg(count("*").alias("row_count"))
    )


def find_multi_leader_teams(memberships: DataFrame) -> DataFrame:
    """Return teams with more than one leader membership. Former leaders count, as the constraint is not time-bound."""
    leader_counts = (
        memberships.filter("is_leader = 1")
        .groupBy("team_id")
        .agg(count("*").alias("leader_count"))
    )
    return leader_counts.filter("leader_count > 1")

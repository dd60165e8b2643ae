"""Table and column profiling for exploring an unfamiliar dataset."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    spark_partition_id,
    stack,
    struct,
    when,
)

from playtally.analytics.sketches import SKETCH_PRECISION
from playtally.functions.clock import micros_between
from playtally.functions.columns import pushdown_barrier, total
from playtally.functions.parsing import parse_json_members, parse_json_string, json_type
from playtally.operators.facts import deduplicate_events
from playtally.operators.frames import union_by_name
from playtally.session import run_concurrently
from playtally.sources.schema import LONG, TABLES, TEXT, TIME, Table
from playtally.sources.tables import create_empty_df, create_small_df

Tables = Mapping[str, DataFrame]

_COUNTS = Table("counts", {"table_name": TEXT, "row_count": LONG})
_COLUMNS = Table("columns", {"table_name": TEXT, "column_name": TEXT})
_SAMPLES = _COLUMNS.extended(sample_value=TEXT)
_DEFINITIONS = _COLUMNS.extended(
    cid="int", data_type=TEXT, not_null="boolean", default_value=TEXT, pk="int"
)

_MERGE_GROUPS = 256


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the exact row count of each table, ordered by table name."""
    counts = [
        df.agg(lit(name), count("*")).toDF(*_COUNTS.columns)
        for name, df in tables.items()
    ]
    return union_by_name([create_empty_df(spark, _COUNTS), *counts]).orderBy(
        "table_name"
    )


def sample_rows(
    spark: SparkSession, tables: Tables, repeatable: bool = False
) -> DataFrame:
    """Return one row from each non-empty table, unpivoted to `table_name`, `column_name` and `sample_value`.

    By default this is the first row Spark finds, which reads only one file. With `repeatable`, it is the
    first row when sorted by all columns. That requires a scan of the first column; the others are read only
    from the parts of files that may contain its minimum value.
    """

    def sample_table(name: str) -> list[tuple]:
        columns = list(map(_quote_identifier, tables[name].columns))
        df = (
            _filter_to_min_key(tables[name]).orderBy(*columns)
            if repeatable
            else tables[name]
        )
        row = df.selectExpr(*(f"CAST({column} AS string)" for column in columns)).head()
        return [(name, column, value) for column, value in zip(df.columns, row or ())]

    return create_small_df(
        spark,
        _SAMPLES,
        [
            row
            for sample in run_concurrently(spark, sample_table, tables)
            for row in sample
        ],
    )


def _filter_to_min_key(df: DataFrame) -> DataFrame:
    """Filter to the minimum value of the first column if it is a long or a string; otherwise return all rows."""
    name, data_type = df.dtypes[0]
    key = col(_quote_identifier(name))
    min_row = df.select(key).orderBy(key).head() if data_type in (LONG, TEXT) else None
    return df.filter(key.eqNullSafe(min_row[0])) if min_row else df


def column_definitions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each column's 0-based position `cid`, stored data type and declared constraints.

    `pk` is the column's 1-based position in the primary key, or 0 if not in it. Undeclared tables have no constraints.
    """
    definitions = []
    for name, df in tables.items():
        table = TABLES.get(name, Table(name, {}))
        for position, (column, data_type) in enumerate(df.dtypes):
            default = str(table.defaults[column]) if column in table.defaults else None
            key_position = (
                table.primary_key.index(column) + 1
                if column in table.primary_key
                else 0
            )
            definitions.append(
                (
                    name,
                    column,
                    position,
                    data_type,
                    column in table.required,
                    default,
                    key_position,
                )
            )
    return create_small_df(spark, _DEFINITIONS, definitions)


def profile_tables(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return `column_definitions` with each table's row count and sample row, ordered by table name and position."""
    definition_columns = (
        "table_name",
        "cid",
        "column_name",
        "data_type",
        "not_null",
        "default_value",
        "pk",
    )
    return (
        column_definitions(spark, tables)
        .join(table_counts(spark, tables), "table_name")
        .join(sample_rows(spark, tables), ["table_name", "column_name"], "left")
        .select(*definition_columns, "row_count", "sample_value")
        .orderBy("table_name", "cid")
    )


def exact_column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts, plus the total `text_length` of strings, in a single scan.

    Longs and timestamps are grouped as numbers, which is much cheaper than casting them to strings like other types.
    Each task holds the distinct values of all columns in its split, so use `with_smaller_splits` for wide tables.
    """
    names, data_types = zip(*df.dtypes)
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")

    def encode_column(position: int) -> list[Column]:
        """Encode a column as (number, text, position). The unused value field gets a non-null placeholder."""
        value = col(_quote_identifier(names[position]))
        data_type = data_types[position]
        if data_type in (LONG, TIME):
            return [
                micros_between(epoch, value) if data_type == TIME else value,
                lit(""),
                lit(position),
            ]
        return [lit(0).cast(LONG), value.cast(TEXT), lit(position)]

    positions = range(len(names))
    unpivoted_df = df.select(
        stack(lit(len(positions)), *chain.from_iterable(map(encode_column, positions)))
    )
    value_counts = (
        unpivoted_df.toDF("number", "text", "place")
        .groupBy("number", "text", "place")
        .count()
    )
    length = when(isnotnull("number"), F.length("text")).alias("length")
    all_positions_df = create_small_df(
        df.sparkSession,
        Table("places", {"place": "int"}),
        [(position,) for position in positions],
    )
    is_text = col("place").isin(
        [position for position in positions if data_types[position] == TEXT]
    )
    profile = (
        union_by_name([value_counts.select("place", "count", length), all_positions_df])
        .groupBy("place")
        .agg(
            total("count").alias("row_count"),
            total("count", isnull("length")).alias("null_count"),
            count("length").alias("distinct_count"),
            when(is_text, total(col("count") * col("length"))).alias("text_length"),
        )
    )
    return profile.select(
        get(lit(list(names)), "place").alias("column_name"), *profile.columns[1:]
    )


def approx_column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's exact row and null counts and approximate distinct count in a single scan.

    HLL sketches are merged in two stages so that no task receives one from every file. Values are hashed first,
    so the sketch accepts any data type and does not skip empty strings.
    """
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            expr(f"count({column}) AS filled"),
            expr(
                f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_PRECISION}) AS sketch"
            ),
        )
        for name, column in zip(df.columns, map(_quote_identifier, df.columns))
    )
    partial_aggregates = (
        df.withColumn("_part", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_part")
        .agg(count("*").alias("rows"), array(*column_stats).alias("summaries"))
        .select("rows", inline("summaries"))
    )
    all_columns_df = create_small_df(
        df.sparkSession, _COLUMNS, [(table_name, name) for name in df.columns]
    )
    return (
        union_by_name([partial_aggregates, all_columns_df])
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            total("rows").alias("row_count"),
            (total("rows") - total("filled")).alias("null_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def event_metadata_profile(events: DataFrame) -> DataFrame:
    """Count events by event type, top-level metadata key and JSON value type.

    Events with no metadata keys are counted under an empty key as `missing`, `invalid` or `empty`.
    """
    members = col("members")
    member = col("member")
    value_type = (
        when(col("is_missing"), "missing")
        .when(members.isNull(), "invalid")
        .when(member.isNull(), "empty")
        .otherwise(json_type(member["value"]))
    )
    is_last_key_occurrence = (
        array_position(members["key"], member["key"]) == col("position") + 1
    )
    # Clients repeat the same few payloads and parsing costs far more than counting, so group before parsing.
    payload_counts = (
        deduplicate_events(events, "event_type", "metadata_json")
        .groupBy("event_type", "metadata_json")
        .count()
    )
    json_key = coalesce(parse_json_string(member["key"]), lit(""))
    return (
        payload_counts.select(
            "event_type",
            "count",
            isnull("metadata_json").alias("is_missing"),
            pushdown_barrier(parse_json_members(col("metadata_json"))).alias("members"),
        )
        .select("*", posexplode_outer(members).alias("position", "member"))
        .filter(member.isNull() | is_last_key_occurrence)
        .groupBy(
            "event_type", json_key.alias("json_key"), value_type.alias("value_type")
        )
        .agg(F.sum("count").alias("event_count"))
    )

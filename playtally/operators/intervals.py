"""Point-in-interval joins that avoid a per-key cross join of points and intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_set,
    explode,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from playtally.operators.frames import union_by_name
from playtally.operators.joins import lookup_join
from playtally.operators.running import with_preceding_aggregates
from playtally.sources.scratch import materialize

# Sentinel end for open-ended intervals; greater than any tick.
OPEN_END = 2**62


def find_covering_intervals(
    points: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    """Return the covered points, with the count of covering intervals (`covers`) and their maximum `label`.

    Args:
        points: Distinct rows with `key` and `tick`, a non-negative integer. Other columns pass through.
        intervals: `key`, `label`, and the ticks `start` (inclusive) and `end` (exclusive).

    Time is bucketed into cells of 2**level ticks. Each interval is assigned the coarsest level at which its start
    and end fall into different cells, which are always an even cell and the next odd one. The interval thus
    covers a suffix of the first and a prefix of the second. With each cell sorted towards the shared boundary,
    an interval covers a point if its endpoint sorts first, which reduces to a running aggregate. Each point is
    replicated once per level used by its key's intervals, so the cost is linear however many intervals overlap.

    Use this for few points and many intervals, and `label_points` for the reverse. Both inputs are read several
    times, so they should be cheap to scan.
    """
    highest_differing_bit = length(F.bin(col("start").bitwiseXOR(col("end")))) - 1
    intervals_with_level = intervals.filter(col("start") < col("end")).withColumn(
        "level", highest_differing_bit
    )
    levels_by_key = intervals_with_level.groupBy(key).agg(
        collect_set("level").alias("levels")
    )

    # An end exactly on the boundary covers nothing in its cell: its last tick sorts after every point in that cell.
    endpoint_cells = array(
        _cell_and_depth(col("start"), col("start")),
        _cell_and_depth(col("end"), col("end") - 1),
    )
    endpoints = intervals_with_level.select(
        key, "level", "label", lit(False).alias("is_point"), inline(endpoint_cells)
    )
    exploded_points = (
        lookup_join(points, levels_by_key, key)
        .select(*points.columns, explode("levels").alias("level"))
        .select(
            "*",
            lit(True).alias("is_point"),
            inline(array(_cell_and_depth(col("tick"), col("tick")))),
        )
    )
    running_aggregates = with_preceding_aggregates(
        _with_tie_breaker(union_by_name([endpoints, exploded_points])),
        keys=[key, "level", "cell"],
        order=["depth", "is_point", "tie_breaker"],
        sums={"covers": (~col("is_point")).cast("bigint")},
        maxima={"best": col("label")},
    )
    return (
        running_aggregates.filter("is_point AND covers > 0")
        .groupBy(*points.columns)
        .agg(F.sum("covers").alias("covers"), F.max("best").alias("label"))
    )


def label_points(points: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Label points like `find_covering_intervals`, without `covers`. Use when points far outnumber intervals.

    The label is computed at every interval boundary, then as-of joined to points on the latest boundary at or before each.
    """
    boundaries = intervals.select(
        key, explode(array("start", "end")).alias("tick")
    ).filter(col("tick") < OPEN_END)
    boundary_labels = union_by_name(
        [boundaries, find_covering_intervals(boundaries.distinct(), intervals, key)]
    )
    label_change = struct("tick", F.max("label").alias("label"))
    label_changes = materialize(
        boundary_labels.groupBy(key, "tick").agg(label_change.alias("change"))
    )
    combined_df = _with_tie_breaker(union_by_name([label_changes, points])).withColumn(
        "is_point", isnull("change")
    )
    labelled_df = with_preceding_aggregates(
        combined_df,
        [key],
        ["tick", "is_point", "tie_breaker"],
        maxima={"latest": col("change")},
    )
    return labelled_df.filter("is_point AND latest.label IS NOT NULL").select(
        *points.columns, "latest.label"
    )


def _with_tie_breaker(df: DataFrame) -> DataFrame:
    """Add a row hash as a tie-breaker, so that many rows with the same tick can be split across partitions."""
    return df.withColumn("tie_breaker", F.hash(*df.columns))


def _cell_and_depth(cell_tick: Column, tick: Column) -> Column:
    """Return the `cell` of `cell_tick` and a `depth` for `tick` that increases towards the sibling cell's boundary."""
    cell = call_function("shiftright", cell_tick, col("level"))
    return struct(
        cell.alias("cell"), when(cell % 2 == 0, tick).otherwise(-tick).alias("depth")
    )

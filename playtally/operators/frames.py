"""General-purpose DataFrame utilities."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, min_by, pmod, sequence


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def date_spine(df: DataFrame, date_col: str, step_days: int = 1) -> DataFrame:
    """Generate dates from the minimum through the maximum of `date_col`, in steps of `step_days`."""
    dates = sequence(
        F.min(date_col), F.max(date_col), expr(f"INTERVAL {step_days} DAYS")
    )
    return df.agg(dates.alias("span")).select(explode("span").alias(date_col))


def bounded_sample(df: DataFrame, size: int, random_key: Column) -> DataFrame:
    """Sample at most `size` rows uniformly, in a single pass and without needing the row count.

    `random_key` assigns each row a random 64-bit integer. Rows are split into `size` buckets by that key, and
    the row with the lowest key in each bucket is kept.
    """
    buckets = df.withColumn("_draw", random_key).groupBy(
        pmod("_draw", lit(size)).alias("_lot")
    )
    return buckets.agg(
        *(min_by(name, "_draw").alias(name) for name in df.columns)
    ).drop("_lot")

"""General-purpose column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    shiftrightunsigned,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

UNKNOWN = "UNKNOWN"


def all_not_null(*columns: str) -> Column:
    """Return true where none of the columns is null."""
    return reduce(and_, map(isnotnull, columns))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`. Return 0 instead of null if there are no values to sum."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def record(**fields: object) -> Column:
    """Build a struct with the given field names. Non-column values are treated as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct in `records`, without a shuffle or a second scan."""
    return inline(array(*records))


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through `value`, so Spark does not inline the expression into every later filter."""
    return explode(array(value))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash `columns` to a number in [0, 1). Unlike `rand`, it is stable across repartitioning and task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns that, unlike plain `xxhash64`, is sensitive to the position of nulls."""
    hash_args = ", ".join(f"{name}, isnull({name})" for name in columns)
    return expr(f"xxhash64({seed}, {hash_args})")


def normalize_country_code(code: Column | str) -> Column:
    """Trim and uppercase a country code, replacing null with UNKNOWN."""
    return coalesce(upper(trim(code)), lit(UNKNOWN))

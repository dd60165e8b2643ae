"""Helpers for building small datasets and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from playtally.definitions import definition_sql
from playtally.sources.schema import (
    DOUBLE,
    LONG,
    SERVICE_TABLES,
    TABLES,
    TEXT,
    TIME,
    Table,
)

_ARROW_TYPES = {
    LONG: pa.int64(),
    DOUBLE: pa.float64(),
    TEXT: pa.string(),
    TIME: pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_ALL_TABLES = (*TABLES.values(), *SERVICE_TABLES)

parse_timestamp = datetime.fromisoformat


def to_arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert dicts to an Arrow table with the table's schema. Omitted columns are null; timestamps may be ISO strings."""
    typed_rows = [
        {
            name: (
                parse_timestamp(value)
                if table.columns[name] == TIME and isinstance(value, str)
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        typed_rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.ddl)


def append_parquet_file(data_dir: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table of the dataset in `data_dir`."""
    table_path = data_dir / f"{table.name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so that a running stream never sees a partial file.
    file_name = f"part-{len(list(table_path.iterdir()))}.parquet"
    temp_path = table_path / ".draft"
    pq.write_table(to_arrow(table, rows), temp_path)
    temp_path.rename(table_path / file_name)


def write_data_set(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write all telemetry tables and return the dataset path. A table is empty unless rows are passed under its name."""
    for table in _ALL_TABLES:
        append_parquet_file(data_dir, table, rows.pop(table.name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table in _ALL_TABLES:
        table_path = Path(data_dir) / f"{table.name}.parquet"
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(table.name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql_definition(
    result: DataFrame, query: Callable, data_dir: str | Path
) -> None:
    """Assert that `result` has the same schema and rows as the query's SQL definition run on `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(definition_sql(query))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, types)
        ), f"found {result.dtypes}, expected {types}"
        assert_rows_equal(result, expected.fetchall())


def run_sql(data_dir: str | Path, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def exact_page_rank(
    nodes: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> dict[int, float]:
    """Compute PageRank over (source, target, weight) edges by solving the linear system directly."""
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


class SimulatedCrash(Exception):
    """Raised to simulate a job being interrupted."""


@contextmanager
def crashing(owner: object, name: str, on_call: int = 1) -> Iterator[None]:
    """Patch a function or method to fail on call number `on_call`, and assert that the block raises that error."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_once(*args: object, **kwargs: object) -> object:
        if next(call_counter) == on_call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, name, fail_once), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def get_data_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each data file under `directory`, to detect whether a job modified it."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.rglob("part-*")
    }


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files, so that any job that reads one fails."""
    contents = {path: path.read_bytes() for path in paths}
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)

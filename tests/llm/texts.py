"""Synthetic text generators and edge-case rows that every corpus operator must handle."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "count",
    "row",
    "place",
    "weight",
    "score",
    "shard",
    "spans",
    "findings",
    "label",
    "odd.name",
)
CONFLICTING_COLUMNS += (
    "document",
    "rate",
    "copies",
    "copy",
    "draw",
    "first",
    "term",
    "word",
    "text_hash",
    "owner",
    "length",
)


def generate_text(seed: int, words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(words)
    )


LONG_TEXT = generate_text(-1, 130_000)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "Ünïcode 😀 twice over"),
    (9004, "Ünïcode 😀 twice over"),
    (None, "a row without an id"),
    (-(2**62), LONG_TEXT),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame with `doc_id`, `text` and the `CONFLICTING_COLUMNS`."""
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string()).repartition(3)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def deduplicate_by_id(rows: Iterable[tuple[int | None, str | None]]) -> dict[int, str]:
    """Drop null IDs and keep one text per ID, mirroring the operators that require unique IDs."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def uses_python_udf(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))

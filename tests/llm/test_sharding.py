from collections import defaultdict

import pytest

from playtally.llm.sharding import assign_shards, write_shards
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    uses_python_udf,
)
from tests.support import assert_rows_equal, settings


def estimate_row_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 16


@pytest.mark.parametrize(
    "odd_rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:-1]], ids=["one giant", "even"]
)
def test_shard_assignment_matches_global_running_sum(spark, odd_rows):
    rows = (
        [(i, generate_text(i, i % 40)) for i in range(300)]
        + [(7, "same")] * 150
        + odd_rows
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(make_documents_df(spark, rows), 13)
    assert not uses_python_udf(sharded_df)

    total_bytes = sum(estimate_row_bytes(text) for _, text in rows)
    offset = 0
    next_slot = defaultdict(int)
    expected = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], estimate_row_bytes(row[1]))
    ):
        shard = (2 * offset + estimate_row_bytes(text)) * 13 // (2 * total_bytes)
        expected.append((doc_id, text, "theirs", "theirs", shard, next_slot[shard]))
        offset += estimate_row_bytes(text)
        next_slot[shard] += 1
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "place", "weight", "shard", "slot"),
        expected,
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = [(i, generate_text(i, 20)) for i in range(30)]
    write_shards(
        assign_shards(make_documents_df(spark, rows), 3), str(tmp_path / "shards")
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), rows
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 4).isEmpty()

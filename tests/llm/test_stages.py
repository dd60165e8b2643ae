"""Tests that the pipeline resumes from its checkpoints and publishes shards that contain no secrets."""

from collections import defaultdict

import pytest

import corpus_pipeline
from playtally.llm.corpus import read
from playtally.llm.secrets import find_secrets
from playtally.llm.sharding import shuffled_shards
from playtally.llm.stages import run_stages
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import SimulatedCrash, assert_rows_equal

STEPS = {
    "filter": lambda df: df.filter("doc_id % 7 <> 0 OR doc_id IS NULL"),
    "repeat": lambda df: df.union(df.filter("doc_id < 100")),
    "shard": lambda df: shuffled_shards(df, 4),
}


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(i, generate_text(i, 9)) for i in range(200)] + EDGE_CASE_ROWS[:-1]
    )
    executed_stages = []
    docs_df.write.parquet(str(tmp_path / "corpus/documents.parquet"))

    def run_pipeline(fail_at=None, settings="", steps=tuple(STEPS)):
        def make_stage(name):
            def apply(_spark, df, _data_dir):
                if name == fail_at:
                    raise SimulatedCrash
                executed_stages.append(name)
                return STEPS[name](df)

            return name, apply

        executed_stages.clear()
        dirs = str(tmp_path / "corpus"), str(tmp_path / "work")
        return run_stages(spark, list(map(make_stage, steps)), *dirs, settings=settings)

    for completed_stage, fail_at in [("filter", "repeat"), ("repeat", "shard")]:
        with pytest.raises(SimulatedCrash):
            run_pipeline(fail_at)
        assert executed_stages == [completed_stage]
    sharded_rows = run_pipeline().collect()
    assert executed_stages == ["shard"]
    assert_rows_equal(
        STEPS["shard"](STEPS["repeat"](STEPS["filter"](docs_df)).repartition(5)),
        sharded_rows,
    )
    positions_by_id = defaultdict(list)
    for row in sharded_rows:
        positions_by_id[row.doc_id].append(1000 * row.shard + row.slot)
    assert (
        sum(
            max(positions) - min(positions) == 1
            for positions in positions_by_id.values()
        )
        < 5
    )

    assert run_pipeline().count() == len(sharded_rows) and executed_stages == []
    next((tmp_path / "work/repeat.parquet").glob("part-*")).unlink()
    run_pipeline(steps=("filter", "repeat"))
    assert executed_stages == ["repeat"]
    run_pipeline(settings="other", steps=("filter", "repeat"))
    assert executed_stages == ["filter", "repeat"]
    docs_df.limit(1).write.parquet(
        str(tmp_path / "corpus/documents.parquet"), mode="append"
    )
    run_pipeline(settings="other", steps=("filter",))
    assert executed_stages == ["filter"]


def test_published_shards_contain_no_secrets(spark, sample_dir, tmp_path):
    assert (
        not find_secrets(read(spark, sample_dir, "documents"))
        .filter("size(secrets) > 0")
        .isEmpty()
    )
    corpus_pipeline.publish_corpus(
        spark, sample_dir, str(tmp_path / "shards"), str(tmp_path / "work")
    )
    published_df = spark.read.parquet(str(tmp_path / "shards"))
    assert find_secrets(published_df).filter("size(secrets) > 0").isEmpty()
    resumed_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path / "work"))
    assert_rows_equal(
        published_df.select("doc_id", "shard", "slot"),
        resumed_df.select("doc_id", "shard", "slot").collect(),
    )

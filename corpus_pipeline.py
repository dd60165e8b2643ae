"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which also contains the
labels and the benchmark. All stages except the last preserve the input schema. Handling of nulls, empty texts and
duplicate rows is documented on the operator that each stage calls; every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from playtally.llm.corpus import read
from playtally.llm.decontamination import drop_contaminated
from playtally.llm.jaccard import drop_near_duplicates
from playtally.llm.queries import (
    DOMAIN_TARGETS,
    NUM_SHARDS,
    domain_mixture,
    toxicity_model,
)
from playtally.llm.secrets import find_secrets, redact_secrets
from playtally.llm.sharding import shuffled_shards, write_shards
from playtally.llm.stages import run_stages


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null or empty texts and duplicate rows are kept."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the smallest id per near-duplicate cluster. Blank texts and null ids are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-gram with a benchmark item. Null or empty texts and duplicate rows are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target domain shares. Texts without tokens are dropped."""
    return domain_mixture(spark, docs, sf_dir).apply(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows for training and assign each one, including duplicates, a unique (`shard`, `slot`) pair."""
    return shuffled_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output as Parquet.

    Passing the `work_dir` of an earlier run on the same input resumes after its last completed stage.
    """
    inputs = ("documents", "labels", "benchmark")
    settings = repr((DOMAIN_TARGETS, NUM_SHARDS))
    return run_stages(spark, STAGES, sf_dir, work_dir, inputs=inputs, settings=settings)


def publish_corpus(
    spark: SparkSession, sf_dir: str, shard_dir: str, work_dir: str | None = None
) -> None:
    """Redact secrets from the output of `run` and write it to a new directory, with one subdirectory per shard."""
    scanned = find_secrets(
        run(spark, sf_dir, work_dir).select(struct("*").alias("row"), "text")
    )
    redacted_row = col("row").withField(
        "text", redact_secrets(col("text"), col("secrets"))
    )
    write_shards(scanned.select(redacted_row.alias("row")).select("row.*"), shard_dir)

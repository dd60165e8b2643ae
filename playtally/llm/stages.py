"""Run a checkpointed pipeline of corpus stages, so an interrupted run resumes after the last completed stage."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playtally.llm.corpus import compact_storage_conf, read
from playtally.sources.progress import ProgressTracker
from playtally.sources.tables import open_source_and_target

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    work_dir: str | None,
    *,
    inputs: Sequence[str] = ("documents",),
    settings: str = "",
) -> DataFrame:
    """Apply the named stages in order to the corpus's `documents`, saving each result as a table in `work_dir`.

    Each completed stage writes a manifest with its row count and fingerprints of its input and output files. A stage
    is skipped while both fingerprints match. Changed input or corrupted output reruns it and all downstream stages.

    Args:
        work_dir: Checkpoint directory. If None, results go to a new folder in the shared directory and nothing
            is resumed.
        inputs: Names of the corpus tables read by any stage.
        settings: Any other configuration that affects the results, as a string. Changing it reruns all stages.
    """
    corpus, checkpoints = open_source_and_target(spark, corpus_dir, work_dir)
    manifests = ProgressTracker(spark, checkpoints.within("manifests").folder)
    docs_df = read(spark, corpus_dir, "documents")
    input_state = {
        "tables": {name: corpus.stamp(name) for name in inputs},
        "settings": settings,
    }
    for name, stage in stages:
        manifest = manifests.details_of(name)
        if (
            manifest
            and manifest["input"] == input_state
            and checkpoints.holds(name)
            and manifest["output"] == checkpoints.stamp(name)
        ):
            _log.info(
                "Keeping the %d rows that the stage %s left earlier",
                manifest["rows"],
                name,
            )
        else:
            result_df = stage(spark, docs_df, corpus_dir)
            with compact_storage_conf(spark):
                row_count = checkpoints.save(result_df, name).count()
            manifest = {
                "input": input_state,
                "output": checkpoints.stamp(name),
                "rows": row_count,
            }
            manifests.record(name, manifest)
        docs_df = read(spark, checkpoints.folder, name)
        input_state = {"tables": {name: manifest["output"]}}
    return docs_df

"""Durable progress markers that let an interrupted job resume."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playtally.sources import files

# The categories of progress tracked per table, each with its own tracker.
CHANGES = "changes"
UPDATES = "updates"
DELIVERIES = "deliveries"
LAYOUT = "layout"


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks completed steps with one marker file per step.

    The marker stores a fingerprint of the step's input. A step counts as done only if the fingerprint matches,
    so it reruns if the input changes or a crash truncates the marker.
    """

    spark: SparkSession
    folder: str

    def stamp_of(self, step: str) -> str | None:
        """Return the fingerprint from the last completion of `step`, or None if it never completed."""
        return files.read_text_file(self.spark, f"{self.folder}/{step}.done")

    def is_done(self, step: str, fingerprint: str = "") -> bool:
        """Return whether `step` last completed with this `fingerprint`."""
        return self.stamp_of(step) == fingerprint

    def mark_done(self, step: str, fingerprint: str = "") -> None:
        """Record that `step` has completed."""
        files.write_text_file(self.spark, f"{self.folder}/{step}.done", fingerprint)

    def count_done(self, prefix: str = "") -> int:
        """Count the steps that have ever completed and whose names start with `prefix`."""
        return files.count_glob_matches(self.spark, f"{self.folder}/{prefix}*.done")

    def record(self, step: str, metadata: dict) -> None:
        """Mark `step` as done, storing `metadata` as JSON for `details_of` to read."""
        self.mark_done(step, json.dumps(metadata))

    def details_of(self, step: str) -> dict | None:
        """Return the latest metadata for `step`, or None if the marker is missing or was truncated by a crash."""
        try:
            return json.loads(self.stamp_of(step) or "")
        except json.JSONDecodeError:
            return None


@dataclass(frozen=True)
class StagingArea:
    """A directory next to a table where a change is fully written before the table is modified.

    A progress marker commits the change. If a job stops while publishing it, the next job publishes it again.
    """

    folder: str
    ledger: ProgressTracker

    def commit(self, batch: str, **metadata: object) -> None:
        """Mark the staged data as complete and record the metadata needed to publish it."""
        self.ledger.record("staged", {"batch": batch, **metadata})

    def pending(self) -> dict | None:
        """Return the metadata of the committed but unpublished change, if any."""
        change = self.ledger.details_of("staged")
        return change if change and not self.ledger.is_done(change["batch"]) else None

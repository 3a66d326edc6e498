"""Resumable pipelines: completed stages are skipped, and partial output is never read."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from jobmill.sources.storage import exists, read_marker, fingerprint_files, write_marker

logger = logging.getLogger(__name__)


class StageRunner:
    """Run pipeline stages in order, each writing to a subdirectory of `output` named after it.

    A stage's completion marker is cleared before it writes and set once it succeeds. The marker
    stores a digest of the inputs and settings of the stage and all upstream stages, so changing
    any of them also triggers a rerun.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self._digest = hashlib.sha256()

    def run(
        self,
        name: str,
        write_stage: Callable[[str], object],
        *,
        inputs: tuple[str | None, ...] = (),
        settings: object = None,
    ) -> str:
        """Run the stage unless it is up to date, and return its output directory.

        Args:
            write_stage: Callback that writes the stage's output to the given directory.
            inputs: External paths that the stage reads, with None for an omitted optional input.
            settings: Any other values that affect the output, compared by `repr`.
        """
        fingerprints = [path and fingerprint_files(self.spark, path) for path in inputs]
        self._digest.update(repr((name, fingerprints, settings)).encode())
        completion_marker = {"finished": self._digest.hexdigest()}
        stage_dir = f"{self.output}/{name}"
        marker_path = f"{self.output}/_stages/{name}.json"
        if read_marker(self.spark, marker_path) == completion_marker and exists(
            self.spark, stage_dir
        ):
            logger.info("stage %s is up to date", name)
        else:
            logger.info("running stage %s", name)
            write_marker(self.spark, marker_path, {"finished": None})
            write_stage(stage_dir)
            write_marker(self.spark, marker_path, completion_marker)
        return stage_dir

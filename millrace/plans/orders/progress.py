"""Checkpoints that track a job's publishing progress across runs."""

import logging
import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from millrace.sources import files

_BEGUN = "begun.json"
_COMMITTED = "committed.json"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A job run covering the orders loaded up to the high-water mark ``loaded_until``."""

    run_no: int
    loaded_until: datetime | None = None


class JobProgress:
    """Tracks a job's runs with JSON marker files under ``checkpoint_dir/job_name``."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str, job_name: str):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", job_name):
            raise ValueError(
                f"a job name must be usable as a folder name, not {job_name!r}"
            )
        self._spark = spark
        self._job_name = job_name
        self._path = f"{checkpoint_dir}/{job_name}"

    def last_committed(self) -> Run:
        """Return the latest committed run, or run 0 if there is none."""
        return self._latest(_COMMITTED)

    def unfinished(self) -> Run | None:
        """Return the run that started but was never committed, if any."""
        last_started = self._latest(_BEGUN)
        return (
            last_started if last_started.run_no > self.last_committed().run_no else None
        )

    def begin(self, run: Run) -> None:
        """Checkpoint the run's high-water mark before publishing."""
        self._record(run, _BEGUN)

    def commit(self, run: Run) -> None:
        """Mark the run as fully published."""
        self._record(run, _COMMITTED)
        _log.info("%s committed %s", self._job_name, run)

    def batch_name(self, run: Run) -> str:
        """Return the batch name used to publish the run's messages."""
        return f"{self._job_name}-{run.run_no}"

    def _record(self, run: Run, marker: str) -> None:
        checkpoint = {"loaded_until": run.loaded_until and run.loaded_until.isoformat()}
        files.commit_json(
            self._spark, f"{self._path}/run={run.run_no}/{marker}", checkpoint
        )

    def _latest(self, marker: str) -> Run:
        run_numbers = files.list_committed_partitions(
            self._spark, self._path, "run", marker
        )
        if not run_numbers:
            return Run(0)
        checkpoint = files.read_json(
            self._spark, f"{self._path}/run={run_numbers[-1]}/{marker}"
        )
        loaded_until = checkpoint["loaded_until"]
        return Run(
            run_numbers[-1], loaded_until and datetime.fromisoformat(loaded_until)
        )

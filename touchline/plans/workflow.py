"""Run the build as six individually schedulable tasks, with a progress journal for resuming after a failure."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from touchline.config import DEFAULT_RULES, DEFAULT_SOURCES, Batch, Rules, SourceLayout
from touchline.errors import ConfigurationError, OutputNotReady, TaskOrderError
from touchline.plans import stages
from touchline.plans.publishing import publish
from touchline.sources.catalog import Catalog
from touchline.sources.filesystem import StoragePath
from touchline.sources.outputs import OutputFolder

TASKS = (
    "ingestion",
    "event_log",
    "canonical_model",
    "state_engine",
    "marts_quality",
    "serving_tables",
)

_COMPLETED_SCHEMA = "completed array<struct<task_no int, task_name string, completed_in_attempt int, output_rows long>>"


@dataclass(frozen=True)
class _BatchProgress:
    """Progress of one batch. Each journal entry is a full snapshot, and the latest entry is the current state."""

    started_at: str
    attempt: int = 1
    completed: list[dict[str, int | str]] = field(default_factory=list)

    @classmethod
    def of_new_batch(cls) -> _BatchProgress:
        return cls(Batch.now().started_at.isoformat())

    @property
    def batch(self) -> Batch:
        return Batch(datetime.fromisoformat(self.started_at))


class Workflow:
    """Runs ``TASKS`` against one output folder. Only the first task needs ``input_dir``."""

    def __init__(
        self,
        input_dir: str | None,
        outputs: OutputFolder,
        catalog: Catalog,
        rules: Rules = DEFAULT_RULES,
        sources: SourceLayout = DEFAULT_SOURCES,
    ):
        self._input_dir = input_dir
        self._outputs = outputs
        self._catalog = catalog
        self._rules = rules
        self._sources = sources
        self._spark = outputs.spark
        self._journal = outputs.path("workflow_journal")

    def run(self) -> DataFrame:
        """Resume an unfinished batch after its last completed task, or run a new batch if there is none."""
        progress = self._last_progress()
        if progress is None or len(progress.completed) == len(TASKS):
            progress = _BatchProgress.of_new_batch()
        else:
            progress = replace(progress, attempt=progress.attempt + 1)
        while len(progress.completed) < len(TASKS):
            progress = self._run_next(progress)
        return self.completed_tasks()

    def run_task(self, task_name: str) -> DataFrame:
        """Run one task and reset its downstream tasks to pending. Running the first task starts a new batch."""
        index = TASKS.index(task_name)
        progress = (
            _BatchProgress.of_new_batch() if index == 0 else self._last_progress()
        )
        if progress is None or len(progress.completed) < index:
            raise TaskOrderError(
                f"{task_name} cannot start until {TASKS[index - 1]} has completed"
            )
        self._run_next(replace(progress, completed=progress.completed[:index]))
        return self.completed_tasks()

    def completed_tasks(self) -> DataFrame:
        """Return the current batch's completed tasks, each with its attempt number and main output row count."""
        entry_paths = self._entries()
        if not entry_paths:
            raise OutputNotReady(f"No task has run in {self._outputs.root}")
        return (
            self._spark.read.schema(_COMPLETED_SCHEMA)
            .json(entry_paths[-1])
            .select(inline("completed"))
        )

    def _run_next(self, progress: _BatchProgress) -> _BatchProgress:
        self._record(progress)
        task_name = TASKS[len(progress.completed)]
        task_result = {
            "task_no": len(progress.completed) + 1,
            "task_name": task_name,
            "completed_in_attempt": progress.attempt,
            "output_rows": self._perform(task_name, progress.batch).count(),
        }
        progress = replace(progress, completed=[*progress.completed, task_result])
        self._record(progress)
        return progress

    def _perform(self, task_name: str, batch: Batch) -> DataFrame:
        """Execute a task and return its main output."""
        outputs, rules = self._outputs, self._rules
        match task_name:
            case "ingestion":
                if self._input_dir is None:
                    raise ConfigurationError("Ingestion needs an input folder")
                return stages.ingest(self._input_dir, outputs, batch, self._sources)
            case "event_log":
                return stages.build_event_log(
                    stages.read_raw_tables(outputs), outputs, batch, rules
                )
            case "canonical_model":
                stages.build_canonical_model(outputs, rules)
                return outputs.read("fact_match")
            case "state_engine":
                stages.build_tournament_state(outputs, rules)
                return outputs.read("state_group_standings")
            case "marts_quality":
                stages.build_marts_and_reports(outputs, rules)
                return outputs.read("mart_team_performance")
            case _:
                publish(outputs, self._catalog)
                return self._catalog.read("mart_match_center")

    def _entries(self) -> list[str]:
        return [
            f"{self._journal}/{name}"
            for name in StoragePath(self._spark, self._journal).child_names()
        ]

    def _last_progress(self) -> _BatchProgress | None:
        entry_paths = self._entries()
        return (
            _BatchProgress(
                **json.loads(StoragePath(self._spark, entry_paths[-1]).read_text())
            )
            if entry_paths
            else None
        )

    def _record(self, progress: _BatchProgress) -> None:
        entry_path = StoragePath(
            self._spark, f"{self._journal}/{len(self._entries()):09d}.json"
        )
        entry_path.create_text(json.dumps(asdict(progress)))

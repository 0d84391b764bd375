"""Build, check, publish and query football tournament data on Spark."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from touchline.config import Batch, CatalogLayout, Settings
from touchline.errors import ConfigurationError, TouchlineError
from touchline.operators.feeds.live_feed import undeclared_fields
from touchline.plans import publishing, stages
from touchline.plans.lookups import Lookups
from touchline.plans.workflow import TASKS, Workflow
from touchline.queries import NAMED_QUERIES
from touchline.session import build_session
from touchline.sources import landing
from touchline.sources.catalog import TABLE_LAYERS, Catalog
from touchline.sources.files import write_csv, write_json
from touchline.sources.outputs import OutputFolder, write_table
from touchline.sources.releases import APPEND, OVERWRITE
from touchline.sources.tables import read_table
from touchline.streaming.alerts import GoalsAfterRedCard
from touchline.streaming.continuous import ContinuousBuild
from touchline.streaming.current_state import (
    GroupStandings,
    LiveScoreboard,
    ProviderMatches,
)
from touchline.streaming.feed_health import EventWindows, FeedSessions
from touchline.streaming.feed_log import FeedToLog

_WRITERS = {"csv": write_csv, "json": write_json, "parquet": write_table}
_FEED_STREAM_JOBS = (
    FeedToLog,
    EventWindows,
    FeedSessions,
    GoalsAfterRedCard,
    LiveScoreboard,
)
_STREAM_JOBS = {
    job.name: job
    for job in (*_FEED_STREAM_JOBS, ProviderMatches, GroupStandings, ContinuousBuild)
}
_LOOKUP_NAMES = [
    name for name in vars(Lookups) if not name.startswith("_") and name != "is_ready"
]


class Commands:
    """One method per command. The first line of each docstring is its help text."""

    def __init__(
        self, spark: SparkSession, options: argparse.Namespace, settings: Settings
    ):
        self._spark = spark
        self._options = options
        self._rules = settings.rules
        self._layout = settings.catalog
        self._sources = settings.sources

    def build(self) -> None:
        """Run every stage from the sources' files, print the summary, and fail if a check fails."""
        outputs = self._outputs()
        stages.build_all(self._options.input, outputs, self._rules, self._sources)
        Lookups(outputs).summary().show(vertical=True)
        publishing.require_quality_passed(outputs)

    def ingest(self) -> None:
        """Store the sources' files as raw tables and start a fresh run log."""
        runs = stages.ingest(
            self._options.input, self._outputs(), Batch.now(), self._sources
        )
        self._print(
            runs.select("source_name", "status", "detail").orderBy("source_name")
        )

    def event_log(self) -> None:
        """Write the event log and the run log of a new batch, ingesting --input first if it is given."""
        outputs = self._outputs()
        input_dir = self._options.input
        raw = (
            stages.write_raw_tables(input_dir, outputs, self._sources)
            if input_dir
            else stages.read_raw_tables(outputs)
        )
        print(
            f"{stages.build_audited_log(raw, outputs, self._rules, stages.RAW_OUTPUTS).count()} events logged"
        )

    def canonical(self) -> None:
        """Replay the event log into teams, players, matches and match events."""
        stages.build_canonical_model(self._outputs(), self._rules)

    def state(self) -> None:
        """Write the group standings and the qualification status."""
        stages.build_tournament_state(self._outputs(), self._rules)

    def marts(self) -> None:
        """Write the three consumer marts."""
        stages.build_marts(self._outputs())

    def quality(self) -> None:
        """Write the contribution and quality reports, and fail if a check fails."""
        outputs = self._outputs()
        self._print(
            stages.build_reports(outputs, self._rules).select("status", "summary.*")
        )
        publishing.require_quality_passed(outputs)

    def gate(self) -> None:
        """Build from the event log, and publish only if every check passes."""
        outputs = self._outputs()
        stages.build_from_log(outputs, self._rules)
        publishing.publish_if_passed(outputs, self._catalog(outputs)).show(
            vertical=True, truncate=False
        )
        publishing.require_quality_passed(outputs)

    def publish(self) -> None:
        """Publish a finished build to the catalog, whatever its checks say."""
        outputs = self._outputs()
        catalog = self._catalog(outputs)
        if self._options.stage_only:
            print(
                f"Release {publishing.stage(outputs, catalog, self._options.mode).number} is stored"
            )
        else:
            publishing.publish(outputs, catalog, self._options.mode)
            self._print(catalog.inventory())

    def releases(self) -> None:
        """List the published releases, after going back to an earlier one if --restore names it."""
        catalog = self._published()
        if self._options.restore is not None:
            publishing.restore(catalog, self._options.restore)
        self._print(catalog.releases.history())
        for folder in catalog.releases.superseded_folders():
            print(f"Safe to expire: {folder}")

    def workflow(self) -> None:
        """Run or resume the six-task workflow, or run one task of it."""
        outputs = self._outputs()
        task = self._options.task
        workflow = Workflow(
            self._options.input,
            outputs,
            self._catalog(outputs),
            self._rules,
            self._sources,
        )
        self._print(workflow.run_task(task) if task else workflow.run())

    def show(self) -> None:
        """Answer a serving query from the build in --output, or else from the current release."""
        tables = self._outputs() if self._options.output else self._published()
        self._print(
            _call_with_cli_args(
                getattr(Lookups(tables), self._options.name), self._options.filters
            )
        )

    def query(self) -> None:
        """Run a named query over a folder of tables."""
        options = self._options
        query = NAMED_QUERIES[self._options.name]
        if options.format and not options.output:
            raise ConfigurationError("--format needs --output")
        layout = None if self._layout == CatalogLayout() else self._layout
        offered = {
            "rules": self._rules,
            "output_dir": options.output,
            "layout": layout,
            "sources": self._sources,
        }
        accepted = {
            name: value
            for name, value in offered.items()
            if name in inspect.signature(query).parameters
        }
        rows = _call_with_cli_args(
            partial(query, self._spark, options.tables, **accepted), options.filters
        )
        (self._export if options.format else self._print)(rows)

    def export(self) -> None:
        """Export one table of a build as CSV or JSON."""
        self._export(self._outputs().read(self._options.name))

    def inventory(self) -> None:
        """List the CSV and JSON files under a folder."""
        self._print(landing.inventory(self._spark, self._options.input))

    def undeclared_fields(self) -> None:
        """List the fields in the event log that the live feed sent but does not declare."""
        self._print(undeclared_fields(self._outputs().read("event_log")))

    def stream(self) -> None:
        """Run a streaming job over the Parquet files that arrive in --input."""
        options = self._options
        job_type = _STREAM_JOBS[self._options.name]
        extras = [self._rules] if job_type in (GroupStandings, ContinuousBuild) else []
        if job_type is LiveScoreboard:
            if not options.tables:
                raise ConfigurationError(
                    "The scoreboard needs --tables, a folder with feed_fixtures.parquet"
                )
            extras = [read_table(self._spark, options.tables, "feed_fixtures")]
        job = job_type(
            options.input, OutputFolder(self._spark, options.output), *extras
        )
        job.start(options.every).awaitTermination()
        self._print(job.result())

    def _outputs(self) -> OutputFolder:
        tables = getattr(self._options, "tables", None)
        names = ("event_log", "ingestion_runs") if tables else ()
        inputs = {name: read_table(self._spark, tables, name) for name in names}
        return OutputFolder(self._spark, self._options.output, inputs)

    def _catalog(self, outputs: OutputFolder) -> Catalog:
        """Tables of the session's own catalog are kept in the output folder unless the settings name a place."""
        if self._layout.catalog or self._layout.location:
            return Catalog(self._spark, self._layout)
        return Catalog(
            self._spark, replace(self._layout, location=outputs.path("published"))
        )

    def _published(self) -> Catalog:
        return Catalog(
            self._spark,
            replace(
                self._layout, location=self._options.published or self._layout.location
            ),
        )

    def _print(self, rows: DataFrame) -> None:
        rows.show(self._options.rows, truncate=False)

    def _export(self, rows: DataFrame) -> None:
        path = f"{self._options.output}/exports/{self._options.name}.{self._options.format}"
        _WRITERS[self._options.format](rows, path)
        print(f"Wrote {path}")


def _call_with_cli_args(
    function: Callable[..., DataFrame], texts: Sequence[tuple[str, str]]
) -> DataFrame:
    """Call a function with NAME=VALUE arguments, each read as the type that the function declares for it."""
    signature = inspect.signature(function)
    declared = {
        name: parameter.annotation for name, parameter in signature.parameters.items()
    }
    try:
        keywords = {
            name: _parse_typed_value(text, declared.get(name)) for name, text in texts
        }
        signature.bind(**keywords)
    except (TypeError, ValueError) as error:
        raise ConfigurationError(f"Cannot use these arguments: {error}") from error
    return function(**keywords)


def _parse_typed_value(text: str, declared: object) -> object:
    """Lists are separated by commas, times are in UTC unless they say otherwise, and empty text is no value."""
    if get_origin(declared) is Sequence:
        return [
            _parse_typed_value(part, get_args(declared)[0])
            for part in text.split(",")
            if part
        ]
    if declared is datetime:
        moment = datetime.fromisoformat(text)
        return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    if declared in (int, float):
        return declared(text)
    return date.fromisoformat(text) if declared is date else text or None


def _filter(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    folders = {
        "input": "folder of source files",
        "output": "folder that holds the build's tables",
        "tables": "folder of existing tables, each as NAME.parquet or NAME.csv",
        "published": "location of the releases, if the settings name none",
    }

    def add(
        run: Callable, needs: Sequence[str] = (), takes: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in (*needs, *takes):
            command.add_argument(
                f"--{name}", required=name in needs, metavar="DIR", help=folders[name]
            )
        command.add_argument(
            "--settings",
            metavar="FILE",
            help="TOML file with [rules], [catalog] and [sources]",
        )
        command.add_argument(
            "--points",
            type=int,
            nargs=3,
            metavar=("WIN", "DRAW", "LOSS"),
            help="points per result",
        )
        command.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
        return command

    add(Commands.build, ["input", "output"])
    add(Commands.ingest, ["input", "output"])
    add(Commands.event_log, ["output"], ["input"])
    add(Commands.canonical, ["output"], ["tables"])
    add(Commands.state, ["output"])
    add(Commands.marts, ["output"])
    add(Commands.quality, ["output"], ["tables"])
    add(Commands.gate, ["output"], ["tables"])
    publish = add(Commands.publish, ["output"], ["tables"])
    publish.add_argument("--mode", choices=[OVERWRITE, APPEND], default=OVERWRITE)
    publish.add_argument(
        "--stage-only",
        action="store_true",
        help="store the release; a later publish switches to it",
    )
    add(Commands.releases, takes=["published"]).add_argument(
        "--restore", type=int, metavar="NUMBER"
    )
    add(Commands.workflow, ["output"], ["input"]).add_argument("--task", choices=TASKS)
    show = add(Commands.show, takes=["output", "tables", "published"])
    show.add_argument("name", choices=_LOOKUP_NAMES)
    show.add_argument("filters", nargs="*", type=_filter, metavar="NAME=VALUE")
    query = add(Commands.query, ["tables"], ["output"])
    query.add_argument(
        "name",
        choices=sorted(NAMED_QUERIES),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("filters", nargs="*", type=_filter, metavar="NAME=VALUE")
    query.add_argument(
        "--format",
        choices=_WRITERS,
        help="export the result to the output folder instead of printing",
    )
    export = add(Commands.export, ["output"])
    export.add_argument("name", choices=TABLE_LAYERS)
    export.add_argument("--format", choices=["csv", "json"], default="csv")
    add(Commands.inventory, ["input"])
    add(Commands.undeclared_fields, ["output"], ["tables"])
    stream = add(Commands.stream, ["input", "output"], ["tables"])
    stream.add_argument("name", choices=_STREAM_JOBS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '30 seconds'; otherwise catch up",
    )
    return parser


def _settings(options: argparse.Namespace) -> Settings:
    settings = Settings.load(options.settings) if options.settings else Settings()
    if not options.points:
        return settings
    win, draw, loss = options.points
    rules = replace(
        settings.rules, points_for_win=win, points_for_draw=draw, points_for_loss=loss
    )
    return replace(settings, rules=rules)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    try:
        settings = _settings(options)
        options.run(Commands(spark or build_session(), options, settings))
    except TouchlineError as error:
        print(f"touchline: {error}", file=sys.stderr)
        return 1
    return 0

"""Releases: sets of tables that are published atomically and can be read from storage by any process.

    <location>/data/<attempt>/<table>/       immutable data files of a table
    <location>/data/<attempt>/<table>.json   completion marker, written after the data files
    <location>/releases/<release>.json       release manifest; the highest number is the current release

A release is committed by creating its manifest with a single atomic rename. Nothing references the new files until
then, so a publish can fail at any point without affecting readers. A retry reuses the tables that have a completion
marker and writes the rest.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.config import Batch
from touchline.errors import OutputNotReady, ReleaseConflict
from touchline.operators.core.relational import literal_rows, union_all
from touchline.operators.serving import drop_filter_keys
from touchline.plans.concurrency import run_concurrently
from touchline.schemas import BOOLEAN, INT, STRING, make_struct
from touchline.sources.filesystem import StoragePath
from touchline.sources.layouts import LAYOUTS, DEFAULT_LAYOUT
from touchline.sources.outputs import OutputFolder

OVERWRITE, APPEND = "overwrite", "append"


@dataclass(frozen=True)
class TablePart:
    """Metadata for the copy of a build table written by one publish attempt."""

    table: str
    attempt: str
    table_format: str
    schema: dict
    partition_by: list[str]
    source_version: str | None

    @property
    def folder(self) -> str:
        """The data path, relative to the store location so that the store can be moved or mirrored."""
        return f"data/{self.attempt}/{self.table}"


@dataclass(frozen=True)
class View:
    """A SQL query over one table in the same release, referenced by the ``{table}`` placeholder."""

    table: str
    query: str


@dataclass(frozen=True)
class ReleaseManifest:
    """The metadata needed to read a release. A table has multiple parts only if it was appended to."""

    number: int
    made_by: str
    tables: Mapping[str, Sequence[TablePart]]
    views: Mapping[str, View]
    published_at: str | None = None

    @classmethod
    def parse(cls, text: str) -> ReleaseManifest:
        manifest = cls(**json.loads(text))
        tables = {
            name: [TablePart(**part) for part in parts]
            for name, parts in manifest.tables.items()
        }
        return replace(
            manifest,
            tables=tables,
            views={name: View(**view) for name, view in manifest.views.items()},
        )


@dataclass(frozen=True)
class Release:
    """A snapshot reader pinned to one release and unaffected by later publishes."""

    spark: SparkSession
    location: str
    record: ReleaseManifest

    def read(self, name: str) -> DataFrame:
        """Read a table or view by its unqualified name."""
        if view := self.record.views.get(name):
            return self.spark.sql(view.query, table=self.read(view.table))
        return drop_filter_keys(self.read_for_filtering(name))

    def read_for_filtering(self, name: str) -> DataFrame:
        """Read a table including its filter key columns, which ``serving.apply_filters`` uses and then drops."""
        if name not in self.record.tables:
            raise OutputNotReady(
                f"Release {self.record.number} in {self.location} has no {name}"
            )
        return union_all(map(self._read_part, self.record.tables[name]))

    def current(self) -> Release:
        return self

    def _read_part(self, part: TablePart) -> DataFrame:
        schema = StructType.fromJson(part.schema)
        reader = self.spark.read.format(part.table_format).schema(schema)
        return reader.load(f"{self.location}/{part.folder}").select(*schema.names)


class ReleaseStore:
    """Manages the releases in one location. Supports concurrent readers and one publisher at a time."""

    def __init__(
        self, spark: SparkSession, location: str, table_format: str = "parquet"
    ):
        self.spark = spark
        self.location = StoragePath(spark, location).qualified()
        self._table_format = table_format

    def numbers(self) -> list[int]:
        """Return all release numbers, oldest first."""
        return [
            int(name.removesuffix(".json"))
            for name in self._path("releases").child_names()
        ]

    def current(self) -> Release:
        if not (numbers := self.numbers()):
            raise OutputNotReady(f"Nothing has been published to {self.location}")
        return self.release(numbers[-1])

    def release(self, number: int) -> Release:
        if not (manifest_path := self._record_path(number)).exists():
            raise OutputNotReady(f"{self.location} has no release {number}")
        return Release(
            self.spark, self.location, ReleaseManifest.parse(manifest_path.read_text())
        )

    def history(self) -> DataFrame:
        """Return one row per release with its publish time and the operation that created it."""
        manifests = [self.release(number).record for number in self.numbers()]
        schema = make_struct(
            release_no=INT, published_at=STRING, made_by=STRING, is_current=BOOLEAN
        )
        rows = [
            (
                manifest.number,
                manifest.published_at,
                manifest.made_by,
                manifest is manifests[-1],
            )
            for manifest in manifests
        ]
        return literal_rows(
            self.spark, [dict(zip(schema.names, row)) for row in rows], schema
        )

    def stage(
        self,
        build: OutputFolder,
        names: Sequence[str],
        views: Mapping[str, View],
        mode: str = OVERWRITE,
    ) -> ReleaseManifest:
        """Stage a build's tables as the next release, hidden from readers until its manifest is passed to ``switch``.

        In ``APPEND`` mode the release also includes all rows of the current release. Publishing is idempotent: if the
        current release came from the same build in the same mode, its manifest is returned and nothing is written.
        """
        tables, versions = (
            {name: getter(name) for name in names}
            for getter in (build.read, build.version)
        )
        latest = (
            self.current().record if self.numbers() else ReleaseManifest(0, "", {}, {})
        )
        if latest.views == views and _matches_source_versions(latest, versions, mode):
            return latest
        number = latest.number + 1
        attempt = f"r{number}_{uuid4().hex[:12]}"
        previous_attempts = self._attempts_at(number)

        def get_or_write_part(name: str) -> TablePart:
            existing_part = self._stored_part(previous_attempts, name, versions[name])
            return existing_part or self._store(
                tables[name], name, attempt, versions[name]
            )

        try:
            parts = run_concurrently(
                self.spark, *[partial(get_or_write_part, name) for name in names]
            )
        except Exception:
            self._path(f"data/{attempt}").remove()
            raise
        base_parts = latest.tables if mode == APPEND else {}
        return ReleaseManifest(
            number,
            mode,
            {
                name: [*base_parts.get(name, ()), part]
                for name, part in zip(names, parts)
            },
            views,
        )

    def switch(self, manifest: ReleaseManifest) -> Release:
        """Commit a staged release. Raises ``ReleaseConflict`` if another release was published since staging."""
        if manifest.published_at is None:
            manifest = replace(
                manifest, published_at=Batch.now().started_at.isoformat()
            )
            try:
                self._record_path(manifest.number).create_text(
                    json.dumps(asdict(manifest))
                )
            except FileExistsError as exc:
                raise ReleaseConflict(
                    f"Another job has published release {manifest.number}; publish again"
                ) from exc
        return self.current()

    def restore(self, number: int) -> Release:
        """Roll back by publishing a new release that references an earlier release's tables. No data is copied."""
        target = self.release(number).record
        return self.switch(
            ReleaseManifest(
                self.numbers()[-1] + 1,
                f"restoring {number}",
                target.tables,
                target.views,
            )
        )

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """Return the directories that are safe to delete: unused by the last ``keep`` releases or a pending publish."""
        numbers = self.numbers()
        retained_tables = [
            parts
            for number in numbers[-keep:]
            for parts in self.release(number).record.tables.values()
        ]
        active_attempts = {part.attempt for parts in retained_tables for part in parts}
        active_attempts.update(self._attempts_at(max(numbers, default=0) + 1))
        return [
            f"{self.location}/data/{name}"
            for name in self._path("data").child_names()
            if name not in active_attempts
        ]

    def _attempts_at(self, number: int) -> list[str]:
        return [
            name
            for name in self._path("data").child_names()
            if name.startswith(f"r{number}_")
        ]

    def _stored_part(
        self, attempts: Sequence[str], name: str, version: str | None
    ) -> TablePart | None:
        """Return a part that one of ``attempts`` completed for this exact table version, if any."""
        marker_paths = [
            self._path(f"data/{attempt}/{name}.json") for attempt in attempts
        ]
        parts = (
            TablePart(**json.loads(marker.read_text()))
            for marker in marker_paths
            if marker.exists()
        )
        return next(
            (part for part in parts if version and part.source_version == version), None
        )

    def _store(
        self, df: DataFrame, name: str, attempt: str, version: str | None
    ) -> TablePart:
        layout = LAYOUTS.get(name, DEFAULT_LAYOUT)
        df = layout.arranged(df)
        part = TablePart(
            name,
            attempt,
            self._table_format,
            df.schema.jsonValue(),
            list(layout.partition_by),
            version,
        )
        layout.writer(df).format(self._table_format).save(
            f"{self.location}/{part.folder}"
        )
        self._path(f"{part.folder}.json").create_text(json.dumps(asdict(part)))
        return part

    def _record_path(self, number: int) -> StoragePath:
        return self._path(f"releases/{number:09d}.json")

    def _path(self, relative_path: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/{relative_path}")


def _matches_source_versions(
    manifest: ReleaseManifest, versions: Mapping[str, str | None], mode: str
) -> bool:
    """Return whether the release was published from these source versions in this mode.

    An unversioned table may have changed, which justifies overwriting it again but not appending it again.
    """
    has_versions = any(versions.values()) if mode == APPEND else all(versions.values())
    published_versions = {
        name: parts[-1].source_version for name, parts in manifest.tables.items()
    }
    return has_versions and manifest.made_by == mode and published_versions == versions

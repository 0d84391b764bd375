"""Tournament rules, source file names, catalog names and batch metadata."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from touchline.errors import ConfigurationError
from touchline.vocabulary import (
    API_FOOTBALL,
    ARCHIVE,
    FOOTBALL_DATA,
    LIVE_FEED,
    SCHEDULE,
)


@dataclass(frozen=True)
class Rules:
    """Source precedence and tournament scoring rules.

    ``source_priority`` lists sources from highest to lowest priority; unlisted sources tie for the lowest priority.
    ``fixture_defaults`` fills null fixture columns, for a live feed that covers one tournament and never names it.
    """

    points_for_win: int = 3
    points_for_draw: int = 1
    points_for_loss: int = 0
    qualifying_places: int = 2
    yellow_card_penalty: int = 1
    red_card_penalty: int = 4
    source_priority: Sequence[str] = (
        LIVE_FEED,
        API_FOOTBALL,
        FOOTBALL_DATA,
        SCHEDULE,
        ARCHIVE,
    )
    hosts: Sequence[str] = ("Orvessia", "Quelmark", "Tessandor")
    fixture_defaults: Mapping[str, str | int] = field(default_factory=dict)


DEFAULT_RULES = Rules()

# Default file names by source and document kind.
SOURCE_FILE_NAMES = {
    API_FOOTBALL: {
        kind: (f"{kind}_raw.json",)
        for kind in ("fixtures", "teams", "standings", "events")
    },
    FOOTBALL_DATA: {
        kind: (f"{kind}_raw.json",) for kind in ("matches", "teams", "standings")
    },
    SCHEDULE: {
        "matches": ("matches_raw.json", "cup.json"),
        "teams": ("teams_raw.json", "cup.teams.json"),
    },
}


@dataclass(frozen=True)
class SourceLayout:
    """Source file paths, absolute or relative to the input folder. A file path may also point to a folder of files.

    In the landing zone, ``folders`` overrides a source's top-level folder name. ``file_names`` overrides a source's
    file names per document kind and supports ``*`` wildcards. The defaults are ``SOURCE_FILE_NAMES`` and
    ``<kind>.json``. File names are matched case-insensitively at any depth.
    """

    feed_teams: str = "sample/teams.json"
    feed_fixtures: str = "sample/fixtures.json"
    feed_match_events: str = "sample/match_events.json"
    archive_teams: str = "archive/teams.csv"
    archive_players: str = "archive/players.csv"
    archive_matches: str = "archive/matches.csv"
    landing: str = "landing"
    manifest: str = "manifest.jsonl"
    folders: Mapping[str, str] = field(default_factory=dict)
    file_names: Mapping[str, Mapping[str, Sequence[str]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = [source for source in self.folders if source not in SOURCE_FILE_NAMES]
        for source, kinds in self.file_names.items():
            unknown += [
                f"{source}.{kind}"
                for kind in kinds
                if kind not in SOURCE_FILE_NAMES.get(source, ())
            ]
        if unknown:
            raise ConfigurationError(
                f"Unknown sources or kinds of document: {', '.join(unknown)}"
            )

    def path(self, input_dir: str, name: str) -> str:
        location = getattr(self, name)
        return (
            location
            if location.startswith("/") or ":/" in location
            else f"{input_dir}/{location}"
        )

    def folder(self, source: str) -> str:
        return self.folders.get(source, source)

    def names(self, source: str, kind: str) -> Sequence[str]:
        return self.file_names.get(source, {}).get(
            kind, (*SOURCE_FILE_NAMES[source][kind], f"{kind}.json")
        )


DEFAULT_SOURCES = SourceLayout()


@dataclass(frozen=True)
class CatalogLayout:
    """Where outputs are published. ``schemas`` maps layers to schema names; ``tables`` renames tables and views."""

    catalog: str | None = None
    schema_prefix: str = ""
    schemas: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)
    location: str | None = None
    table_format: str = "parquet"

    def schema(self, layer: str) -> str:
        return self.schema_prefix + self.schemas.get(layer, layer)

    def table(self, name: str) -> str:
        return self.tables.get(name, name)


@dataclass(frozen=True)
class Settings:
    """The contents of a settings file."""

    rules: Rules = field(default_factory=Rules)
    catalog: CatalogLayout = field(default_factory=CatalogLayout)
    sources: SourceLayout = field(default_factory=SourceLayout)

    @classmethod
    def load(cls, path: str) -> Settings:
        """Read a TOML file with optional ``[rules]``, ``[catalog]`` and ``[sources]``. Unknown keys are an error."""
        try:
            with open(path, "rb") as file:
                sections = tomllib.load(file)
            config_types = {
                "rules": Rules,
                "catalog": CatalogLayout,
                "sources": SourceLayout,
            }
            return cls(
                *[
                    config_type(**sections.pop(name, {}))
                    for name, config_type in config_types.items()
                ],
                **sections,
            )
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise ConfigurationError(
                f"Cannot use the settings in {path}: {error}"
            ) from error


@dataclass(frozen=True)
class Batch:
    """A single job run. Every record the run logs is tagged with its start time and batch id."""

    started_at: datetime

    @classmethod
    def now(cls) -> Batch:
        return cls(datetime.now(UTC))

    @property
    def batch_id(self) -> str:
        return f"batch-{self.started_at.astimezone(UTC):%Y%m%d%H%M%S}"

    @property
    def stamp(self) -> str:
        """The start time with microsecond precision, for ids that must be unique across runs."""
        return f"{self.started_at.astimezone(UTC):%Y%m%d%H%M%S%f}"

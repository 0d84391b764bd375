"""Raw tables for all five sources, read from Parquet or from the original source files."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from touchline.config import DEFAULT_SOURCES, SourceLayout
from touchline.errors import SourceError
from touchline.sources import landing
from touchline.sources.files import read_csv_by_header, read_json_arrays
from touchline.sources.filesystem import StoragePath
from touchline.sources.tables import INPUT_SCHEMAS, read_table

FEEDS = ("feed_teams", "feed_fixtures", "feed_match_events")
ARCHIVE_TABLES = ("archive_teams", "archive_players", "archive_matches")


@dataclass(frozen=True)
class RawTables:
    """Source data with schemas applied, before any cleaning."""

    feed_teams: DataFrame
    feed_fixtures: DataFrame
    feed_match_events: DataFrame
    landed_documents: DataFrame
    archive_teams: DataFrame
    archive_players: DataFrame
    archive_matches: DataFrame

    @classmethod
    def names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> RawTables:
        return cls(**{name: read_table(spark, data_dir, name) for name in cls.names()})

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        input_dir: str,
        sources: SourceLayout = DEFAULT_SOURCES,
    ) -> RawTables:
        return cls(
            **{
                name: read_source(spark, input_dir, name, sources)
                for name in cls.names()
            }
        )


def read_source(
    spark: SparkSession,
    input_dir: str,
    name: str,
    sources: SourceLayout = DEFAULT_SOURCES,
) -> DataFrame:
    """Read a raw table from its source files. The live feed is required; other missing sources yield empty tables."""
    if name == "landed_documents":
        return _read_landing_zone(spark, input_dir, sources)
    path = sources.path(input_dir, name)
    if name in ARCHIVE_TABLES:
        return read_csv_by_header(spark, path, INPUT_SCHEMAS[name])
    if not StoragePath(spark, path).has_data():
        raise SourceError(f"The live feed's {path} is missing or empty")
    return read_json_arrays(spark, path, INPUT_SCHEMAS[name])


def _read_landing_zone(
    spark: SparkSession, input_dir: str, sources: SourceLayout
) -> DataFrame:
    root = sources.path(input_dir, "landing")
    manifest_path = sources.path(input_dir, "manifest")
    if StoragePath(spark, manifest_path).exists():
        manifest_df = spark.read.schema(landing.MANIFEST_SCHEMA).json(
            manifest_path, mode="FAILFAST"
        )
    else:
        manifest_df = landing.infer_manifest_from_paths(spark, root, sources)
    return landing.read_documents(manifest_df, root)

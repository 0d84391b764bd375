"""Readers for the input tables, each stored as a file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.errors import SourceError
from touchline.sources.files import read_csv_by_header
from touchline.sources.filesystem import StoragePath

INPUT_SCHEMAS = {
    "feed_teams": schemas.FEED_TEAMS,
    "feed_fixtures": schemas.FEED_FIXTURES,
    "feed_match_events": schemas.FEED_MATCH_EVENTS,
    "landed_documents": schemas.LANDED_DOCUMENTS,
    "archive_teams": schemas.ARCHIVE_TEAMS,
    "archive_players": schemas.ARCHIVE_PLAYERS,
    "archive_matches": schemas.ARCHIVE_MATCHES,
    "event_log": schemas.EVENT_LOG,
    "knockout_log": schemas.EVENT_LOG,
    "ingestion_runs": schemas.INGESTION_RUNS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema, falling back to ``<name>.csv``."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if StoragePath(spark, parquet_path).exists():
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(parquet_path)
    if StoragePath(spark, csv_path).exists():
        return read_csv_by_header(spark, csv_path, INPUT_SCHEMAS[name])
    raise SourceError(f"{data_dir} has neither {name}.parquet nor {name}.csv")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]

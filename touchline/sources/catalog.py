"""Register published outputs under stable names in a Spark catalog.

Each release has its own catalog tables, suffixed with its number. Readers query a view over the current release. The
view is updated atomically, so it always exists and its schema can change. Views are updated one at a time, so readers
that need a consistent snapshot across tables should use ``Catalog.current()``.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from touchline.config import CatalogLayout
from touchline.errors import OutputNotReady, ReleaseConflict
from touchline.functions.text import quoted
from touchline.operators.core.relational import union_all
from touchline.sources.releases import (
    TablePart,
    ReleaseManifest,
    Release,
    ReleaseStore,
    View,
)

# The layer of each published table and view. Each layer maps to a catalog schema.
TABLE_LAYERS = {
    "event_log": "event_log",
    "dim_team": "canonical",
    "dim_player": "canonical",
    "fact_match": "canonical",
    "fact_match_event": "canonical",
    "state_group_standings": "state",
    "state_qualification_status": "state",
    "mart_group_standings": "marts",
    "mart_match_center": "marts",
    "mart_team_performance": "marts",
    "source_contribution_report": "quality",
    "quality_report": "quality",
}
VIEW_LAYERS = {
    "latest_quality_status": "quality",
    "source_contribution_summary": "quality",
    "tournament_summary": "marts",
}
_OBJECT_LAYERS = TABLE_LAYERS | VIEW_LAYERS

VIEWS = {
    "latest_quality_status": View(
        "quality_report", "SELECT status, summary, row_counts FROM {table}"
    ),
    "source_contribution_summary": View(
        "source_contribution_report", "SELECT * FROM {table}"
    ),
    "tournament_summary": View(
        "state_group_standings",
        """SELECT tournament_id, competition_year, count(*) AS standings_rows,
                  count(DISTINCT group_id) AS groups_generated, count(DISTINCT team_id) AS teams_in_state
           FROM {table} GROUP BY ALL""",
    ),
}


def count_rows_per_object(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the row count of every published table and view, loading each by name with ``read_table``."""
    return union_all(
        read_table(name).agg(
            lit(name).alias("object_name"),
            lit(layer).alias("layer"),
            lit("view" if name in VIEW_LAYERS else "table").alias("object_type"),
            count("*").alias("row_count"),
        )
        for name, layer in _OBJECT_LAYERS.items()
    )


class Catalog:
    """Registers the current release under the layout's names. The storage location defaults to the Spark warehouse."""

    def __init__(self, spark: SparkSession, layout: CatalogLayout):
        self.spark = spark
        self._layout = layout
        namespace = "-".join(
            filter(None, ("touchline", layout.catalog, layout.schema("marts")))
        )
        location = (
            layout.location
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/{namespace}"
        )
        self.releases = ReleaseStore(spark, location, layout.table_format)

    def full_name(self, name: str, suffix: str = "") -> str:
        return f"{self._schema_name(_OBJECT_LAYERS[name])}.{_quote_identifier(self._layout.table(name) + suffix)}"

    def current(self) -> Release:
        """Load the current release directly from storage. This works even if the process's catalog is empty."""
        return self.releases.current()

    def register(self) -> None:
        """Point every view at the current release. This is idempotent and also populates a new process's catalog."""
        release = self.current()
        for layer in dict.fromkeys(_OBJECT_LAYERS.values()):
            schema_path = quoted(
                f"{self.releases.location}/schemas/{self._layout.schema(layer)}"
            )
            location_clause = (
                f" LOCATION {schema_path}" if self._layout.location else ""
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._schema_name(layer)}{location_clause}"
            )
        queries = {}
        for name, parts in release.record.tables.items():
            columns = release.read(name).columns
            queries[name] = " UNION ALL ".join(
                self._selection(part, columns) for part in parts
            )
        for name, view in release.record.views.items():
            queries[name] = view.query.format(table=f"({queries[view.table]})")
        for name, query in queries.items():
            self._point(name, query)
        self._forget_old_parts()

    def read(self, name: str) -> DataFrame:
        """Read a table or view from the catalog by its unqualified name."""
        full_name = self.full_name(name)
        if not self.spark.catalog.tableExists(full_name):
            raise OutputNotReady(f"{full_name} has not been published")
        return self.spark.table(full_name)

    def inventory(self) -> DataFrame:
        return count_rows_per_object(self.read)

    def _schema_name(self, layer: str) -> str:
        return ".".join(
            _quote_identifier(part)
            for part in (self._layout.catalog, self._layout.schema(layer))
            if part
        )

    def _part_name(self, part: TablePart) -> str:
        return self.full_name(part.table, f"_{part.attempt}")

    def _selection(self, part: TablePart, columns: list[str]) -> str:
        """Register a part as an external table and return a query that selects the published columns from it."""
        table = self._part_name(part)
        schema = StructType.fromJson(part.schema).toNullable()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(part.partition_by)})"
            if part.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING {part.table_format} {partition_clause}"
            f" LOCATION {quoted(f'{self.releases.location}/{part.folder}')}"
        )
        if partition_clause:
            self.spark.catalog.recoverPartitions(table)
        select_exprs = (
            ("" if column in schema.names else "NULL AS ") + _quote_identifier(column)
            for column in columns
        )
        return f"SELECT {', '.join(select_exprs)} FROM {table}"

    def _point(self, name: str, query: str) -> None:
        full_name = self.full_name(name)
        spark_catalog = self.spark.catalog
        if not spark_catalog.tableExists(full_name):
            self.spark.sql(f"CREATE VIEW {full_name} AS {query}")
        elif spark_catalog.getTable(full_name).tableType == "VIEW":
            # CREATE OR REPLACE is not atomic: it drops the view before recreating it.
            self.spark.sql(f"ALTER VIEW {full_name} AS {query}")
        else:
            raise ReleaseConflict(
                f"{full_name} is a table that belongs to no release; rename it and publish again"
            )

    def _forget_old_parts(self) -> None:
        """Drop catalog tables used by the third-latest release but not by the latest two. Data files are kept."""

        def get_table_names(manifest: ReleaseManifest) -> Iterator[str]:
            return (
                self._part_name(part)
                for parts in manifest.tables.values()
                for part in parts
            )

        manifests = [
            self.releases.release(number).record
            for number in self.releases.numbers()[-3:]
        ]
        for table in set(get_table_names(manifests[0])).difference(
            *map(get_table_names, manifests[-2:])
        ):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

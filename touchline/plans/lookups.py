"""Query API for applications and dashboards. Runs the serving queries against the tables of a build or release."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from touchline.errors import OutputNotReady
from touchline.operators import serving
from touchline.operators.model.standings import TOURNAMENT_KEY
from touchline.operators.quality.report import explode_report_checks
from touchline.operators.serving import FilterValue
from touchline.sources.catalog import TABLE_LAYERS

FILTER_COLUMNS = ("group_id", "status", "source_name", "home_team_id", "away_team_id")


class TableReader(Protocol):
    def read(self, name: str) -> DataFrame: ...

    def read_for_filtering(self, name: str) -> DataFrame: ...


class TableSource(Protocol):
    """A source of tables: a build output folder, catalog, release store, single release or continuous build."""

    def current(self) -> TableReader: ...


class Lookups:
    """Serves queries from stored tables only, raising ``OutputNotReady`` if a required table is missing.

    With a catalog or release store, each call reads all its tables from the release that is current at call time.
    """

    def __init__(self, tables: TableSource):
        self._tables = tables

    def is_ready(self) -> bool:
        """Return whether all output tables can be read."""
        try:
            self._read(*TABLE_LAYERS)
        except OutputNotReady:
            return False
        return True

    def summary(self) -> DataFrame:
        return serving.build_summary(
            dict(zip(serving.SUMMARIZED_TABLES, self._read(*serving.SUMMARIZED_TABLES)))
        )

    def tournaments(self) -> DataFrame:
        return serving.build_tournament_catalog(*self._read("fact_match"))

    def tournament_options(self) -> DataFrame:
        return serving.tournament_options(*self._read("fact_match"))

    def overview(self, **filters: FilterValue) -> DataFrame:
        reader = self._tables.current()
        tournament_filters = {name: filters.pop(name, None) for name in TOURNAMENT_KEY}
        marts = map(
            reader.read_for_filtering, ("mart_match_center", "mart_group_standings")
        )
        overview = serving.build_tournament_overview(
            *(serving.apply_filters(mart, **tournament_filters) for mart in marts)
        )
        return serving.apply_filters(overview, **filters)

    def matches_by_status(self, **filters: FilterValue) -> DataFrame:
        return serving.matches_by_status(
            serving.apply_filters(self._filterable("mart_match_center"), **filters)
        )

    def filter_options(
        self, columns: Sequence[str] = FILTER_COLUMNS, **filters: FilterValue
    ) -> DataFrame:
        return serving.filter_options(
            serving.apply_filters(self._filterable("mart_match_center"), **filters),
            columns,
        )

    def standings(self, **filters: FilterValue) -> DataFrame:
        return serving.standings_listing(
            self._filterable("mart_group_standings"), **filters
        )

    def qualification(self, **filters: FilterValue) -> DataFrame:
        return serving.apply_filters(
            self._filterable("state_qualification_status"), **filters
        )

    def matches(self, team_id: str | None = None, **filters: FilterValue) -> DataFrame:
        return serving.match_listing(
            self._filterable("mart_match_center"), team_id, **filters
        )

    def match(self, match_id: str) -> DataFrame:
        return serving.get_match_detail(*self._read("mart_match_center"), match_id)

    def teams(self, **filters: FilterValue) -> DataFrame:
        reader = self._tables.current()
        performance = reader.read_for_filtering("mart_team_performance")
        return serving.list_teams(performance, reader.read("dim_team"), **filters)

    def leaderboard(self, **filters: FilterValue) -> DataFrame:
        return serving.build_team_leaderboard(
            self._filterable("mart_team_performance"), **filters
        )

    def team(self, team_id: str) -> DataFrame:
        return serving.get_team_detail(
            *self._read("dim_team", "mart_team_performance", "fact_match"), team_id
        )

    def sources(self) -> DataFrame:
        return (
            self._tables.current()
            .read("source_contribution_report")
            .orderBy("source_name")
        )

    def quality(self) -> DataFrame:
        return explode_report_checks(*self._read("quality_report"))

    def _read(self, *table_names: str) -> list[DataFrame]:
        return list(map(self._tables.current().read, table_names))

    def _filterable(self, table_name: str) -> DataFrame:
        return self._tables.current().read_for_filtering(table_name)

"""Incremental updates of matches and standings from new event log rows, without rescanning earlier ones.

The caller numbers the increments. Applying an increment is idempotent, so an interrupted job can simply be rerun.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from touchline.config import DEFAULT_RULES, Batch, Rules
from touchline.errors import OutputNotReady
from touchline.operators.core.relational import skew_aware_join, union_all
from touchline.operators.model.derived_events import standing_events
from touchline.operators.model.marts import match_center, team_performance
from touchline.operators.model.matches import (
    match_reports,
    explode_match_sides,
    merge_match_reports,
)
from touchline.operators.model.players import (
    extract_player_candidates,
    winning_candidates,
)
from touchline.operators.model.standings import (
    GROUP_KEY,
    STANDING_KEY,
    TOURNAMENT_KEY,
    filter_group_matches,
    explode_group_match_sides,
    group_standings,
    qualification_status,
    diff_standings,
)
from touchline.operators.model.teams import (
    extract_team_registrations,
    winning_registrations,
)
from touchline.plans.concurrency import run_concurrently
from touchline.schemas import DIM_PLAYER, DIM_TEAM, FACT_MATCH
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.outputs import OutputFolder
from touchline.sources.scratch import cached, checkpoint

# Identifies a team within a tournament.
_TOURNAMENT_TEAM_KEY = (*TOURNAMENT_KEY, "team_id")
# The match columns needed to compute standings.
_STANDINGS_INPUT_COLUMNS = (
    *GROUP_KEY,
    "match_id",
    "home_team_id",
    "away_team_id",
    "status",
    "home_score",
    "away_score",
)


class IncrementalModel:
    """Maintains match, team and standings tables that always equal a full rebuild from all applied increments.

    Two secondary indexes, matches by group and groups by team, let increments avoid full table scans.
    """

    def __init__(self, outputs: OutputFolder, rules: Rules = DEFAULT_RULES):
        self._spark = outputs.spark
        self._rules = rules
        self.matches = KeyedTable(
            outputs.spark, outputs.path("current_matches"), ["match_id"]
        )
        self.teams = KeyedTable(
            outputs.spark, outputs.path("current_teams"), ["team_id"]
        )
        self.standings = KeyedTable(
            outputs.spark, outputs.path("current_standings"), GROUP_KEY
        )
        self._by_group = KeyedTable(
            outputs.spark,
            outputs.path("matches_by_group"),
            [*GROUP_KEY, "match_id"],
            GROUP_KEY,
        )
        self._groups_of_team = KeyedTable(
            outputs.spark, outputs.path("groups_by_team"), STANDING_KEY, ["team_id"]
        )

    def merge_matches(
        self, log_rows: DataFrame, increment: int
    ) -> tuple[DataFrame, DataFrame]:
        """Merge an increment into the match table and return the affected matches before and after the merge.

        Each stored match retains the reports that supplied its values, which is enough to merge late-arriving events.
        """
        return self.matches.merge(
            match_reports(log_rows, self._rules),
            lambda reports: merge_match_reports(reports).withColumn(
                "last_increment", lit(increment)
            ),
            increment,
            reopen=lambda stored_matches: stored_matches.select(inline("evidence")),
        )

    def merge_matches_by_period(
        self, log: DataFrame, cutoffs: Sequence[datetime]
    ) -> None:
        """Split the log at the cutoffs into increments 1, 2, ... and merge them, resuming after the last one applied."""
        periods = zip([None, *cutoffs], [*cutoffs, None], strict=True)
        ingested_at = col("ingestion_timestamp")
        for increment, (start, end) in enumerate(periods, 1):
            if increment > self.matches.version():
                log_rows = log.filter(ingested_at >= start) if start else log
                self.merge_matches(
                    log_rows.filter(ingested_at < end) if end else log_rows, increment
                )

    def apply(self, log_rows: DataFrame, increment: int) -> None:
        """Merge an increment into all tables, recomputing standings only for the affected groups."""
        (old_matches, new_matches), (old_teams, new_teams) = run_concurrently(
            self._spark,
            lambda: self.merge_matches(log_rows, increment),
            lambda: self.teams.merge(
                extract_team_registrations(log_rows, self._rules),
                winning_registrations,
                increment,
            ),
        )
        renamed_teams = new_teams.select("team_id", "team_name").subtract(
            old_teams.select("team_id", "team_name")
        )
        with cached(renamed_teams):
            self._derive(
                old_matches, new_matches.drop("evidence"), renamed_teams, increment
            )

    def _derive(
        self,
        old_matches: DataFrame,
        new_matches: DataFrame,
        renamed_teams: DataFrame,
        increment: int,
    ) -> None:
        old_group_matches = filter_group_matches(old_matches)
        new_group_matches = filter_group_matches(new_matches)
        self._by_group.upsert(
            new_group_matches.select(*_STANDINGS_INPUT_COLUMNS),
            clear=old_group_matches,
            version=increment,
        )
        if self._is_first(increment):
            standings = group_standings(
                self._by_group.written_in(increment), self.teams.read(), self._rules
            )
            self.standings.upsert(standings, version=increment)
        else:
            changed_groups = self._by_group.keys_changed_in(increment)
            renamed_team_groups = self._groups_of_team.lookup(
                renamed_teams, before=increment
            )
            affected_groups = union_all(
                df.select(*GROUP_KEY) for df in (changed_groups, renamed_team_groups)
            )
            self.standings.refresh(
                affected_groups, self._by_group, self._rank, increment
            )
        # Index only groups with standings, since only those show team names. Entries are not removed when a team
        # leaves a group; a stale entry only causes a redundant recomputation of that group.
        self._groups_of_team.upsert(
            self.standings.written_in(increment).select(*STANDING_KEY),
            version=increment,
        )

    def _is_first(self, increment: int) -> bool:
        """Return whether this is the initial load, in which case there are no earlier rows to look up or delete."""
        return self.standings.version(before=increment) < 0

    def _rank(self, matches: DataFrame) -> DataFrame:
        return group_standings(
            matches, self.teams.around(explode_group_match_sides(matches)), self._rules
        )


class IncrementalBuild(IncrementalModel):
    """Extends ``IncrementalModel`` with players, qualification status and marts, updating only the affected keys."""

    def __init__(self, outputs: OutputFolder, rules: Rules = DEFAULT_RULES):
        super().__init__(outputs, rules)

        def open_table(name: str, *keys: Sequence[str]) -> KeyedTable:
            return KeyedTable(outputs.spark, outputs.path(name), *keys)

        self._players = open_table("current_players", ["player_id"])
        self._qualification = open_table("current_qualification", GROUP_KEY)
        self._center = open_table("current_match_center", ["match_id"])
        self._performance = open_table("current_team_performance", _TOURNAMENT_TEAM_KEY)
        self._standings_of_entry = open_table(
            "standings_by_entry", STANDING_KEY, _TOURNAMENT_TEAM_KEY
        )
        self._unnamed_sides = open_table(
            "unnamed_sides_by_team", ["team_id", "match_id"], ["team_id"]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table by the name it has in a full build."""
        tables_by_name = {
            "dim_team": (self.teams, DIM_TEAM.names),
            "dim_player": (self._players, DIM_PLAYER.names),
            "fact_match": (self.matches, FACT_MATCH.names),
            "state_group_standings": (self.standings, "*"),
            "state_qualification_status": (self._qualification, "*"),
            "mart_group_standings": (self.standings, "*"),
            "mart_match_center": (self._center, "*"),
            "mart_team_performance": (self._performance, "*"),
        }
        if name not in tables_by_name:
            raise OutputNotReady(f"{name} is made only by a full build")
        table, columns = tables_by_name[name]
        return table.read().select(columns)

    def apply(self, log_rows: DataFrame, increment: int) -> None:
        run_concurrently(
            self._spark,
            partial(super().apply, log_rows, increment),
            lambda: self._players.merge(
                extract_player_candidates(log_rows, self._rules),
                winning_candidates,
                increment,
            ),
        )

    def _derive(
        self,
        old_matches: DataFrame,
        new_matches: DataFrame,
        renamed_teams: DataFrame,
        increment: int,
    ) -> None:
        refresh_standings = partial(
            super()._derive, old_matches, new_matches, renamed_teams, increment
        )

        def refresh_standings_and_downstream() -> None:
            refresh_standings()
            run_concurrently(
                self._spark,
                partial(self._qualify, increment),
                partial(self._sum_entries, increment),
            )

        run_concurrently(
            self._spark,
            refresh_standings_and_downstream,
            partial(self._name_sides, new_matches, renamed_teams, increment),
        )

    def _qualify(self, increment: int) -> None:
        statuses = qualification_status(
            self.standings.written_in(increment), self._rules
        )
        changed_groups = (
            None
            if self._is_first(increment)
            else self.standings.keys_changed_in(increment)
        )
        self._qualification.upsert(statuses, clear=changed_groups, version=increment)

    def _sum_entries(self, increment: int) -> None:
        """Re-aggregate team performance for the current and former members of each recomputed group."""
        old_standings = self.standings.replaced_in(increment)
        new_standings = self.standings.written_in(increment)
        self._standings_of_entry.upsert(
            new_standings, clear=old_standings, version=increment
        )
        if self._is_first(increment):
            self._performance.upsert(team_performance(new_standings), version=increment)
        else:
            stale_keys = self._standings_of_entry.keys_changed_in(increment)
            self._performance.refresh(
                stale_keys, self._standings_of_entry, team_performance, increment
            )

    def _name_sides(
        self, new_matches: DataFrame, renamed_teams: DataFrame, increment: int
    ) -> None:
        """Populate match center team names for new matches and for existing ones that look up a renamed team's name."""
        unnamed_sides = explode_match_sides(new_matches).filter(
            "IF(is_home, home_team_name, away_team_name) IS NULL"
        )
        self._unnamed_sides.upsert(
            unnamed_sides.select("team_id", "match_id").dropna(subset="team_id"),
            version=increment,
        )
        new_matches = new_matches.select(*FACT_MATCH.names)
        if self._is_first(increment):
            self._center.upsert(
                match_center(new_matches, self.teams.read()), version=increment
            )
            return
        # The new matches are already available, so both lookups can read the version before this increment.
        affected_ids = self._unnamed_sides.lookup(
            renamed_teams, before=increment
        ).select("match_id")
        stale_ids = skew_aware_join(
            affected_ids,
            new_matches.select("match_id"),
            ["match_id"],
            "left_anti",
            nulls_match=True,
        )
        with cached(stale_ids), cached(
            self.matches.lookup(stale_ids, before=increment).select(*FACT_MATCH.names)
        ) as stale_matches:
            matches = union_all([new_matches, stale_matches])
            self._center.upsert(
                match_center(matches, self.teams.around(explode_match_sides(matches))),
                version=increment,
            )


def update_standings(
    table: KeyedTable, standings: DataFrame, outputs: OutputFolder, batch: Batch
) -> DataFrame:
    """Sync a standings table that has one row per key, write an event for each change and return the changes."""
    changes = checkpoint(diff_standings(table.read(), standings))
    outputs.write("standing_events", standing_events(changes, batch))
    table.upsert(
        changes.filter("new IS NOT NULL").select(*STANDING_KEY, "new.*"),
        clear=changes.filter("new IS NULL"),
    )
    return changes

"""Serving queries over the published tables. Lookups with no matching rows return an empty DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    grouping,
    inline,
    lit,
    ltrim,
    row_number,
    sort_array,
    struct,
    upper,
    when,
)

from touchline.functions.text import comparable, null_text
from touchline.operators.core.relational import combine_counts, skew_aware_join
from touchline.operators.model.standings import TOURNAMENT_KEY, filter_group_matches
from touchline.vocabulary import FINISHED_STATUSES

FilterValue = str | int | float | None

_SUMMARY_COUNT_TABLES = {
    "events_created": "event_log",
    "teams": "dim_team",
    "matches": "fact_match",
    "match_events": "fact_match_event",
}
SUMMARIZED_TABLES = (
    *_SUMMARY_COUNT_TABLES.values(),
    "state_group_standings",
    "quality_report",
)
_FILTER_KEY_PREFIX = "_filter_"


def filter_key(name: str) -> str:
    """Return the name of the optional column that stores the values of ``name`` normalized for filtering."""
    return _FILTER_KEY_PREFIX + name


def with_filter_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        rows.withColumns({filter_key(name): comparable(name) for name in columns})
        if columns
        else rows
    )


def drop_filter_keys(rows: DataFrame) -> DataFrame:
    key_cols = [name for name in rows.columns if name.startswith(_FILTER_KEY_PREFIX)]
    return rows.drop(*key_cols) if key_cols else rows


def apply_filters(rows: DataFrame, **filters: FilterValue) -> DataFrame:
    """Return the rows that match all equality filters. Null or blank values and unknown columns are skipped.

    Padding is ignored and ``2024.0`` equals ``2024``, since such values are common in forms and CSV files. For integer
    columns and columns with a ``filter_key``, only the filter value is normalized, so an equality predicate is pushed
    down to the Parquet scan. Other columns push down a looser substring predicate: any matching value also contains
    the normalized filter value, ignoring a minus sign. Filter key columns are dropped from the result.
    """
    dtypes = dict(rows.dtypes)
    for name, value in filters.items():
        if name not in dtypes or value is None or not str(value).strip():
            continue
        normalized_value = comparable(lit(str(value)))
        if dtypes[name] in ("int", "bigint"):
            rows = rows.filter(col(name) == normalized_value.try_cast(dtypes[name]))
        elif filter_key(name) in dtypes:
            rows = rows.filter(col(filter_key(name)) == normalized_value)
        else:
            string_col = col(name).cast("string")
            rows = rows.filter(
                string_col.contains(ltrim(normalized_value, lit("-")))
                & (comparable(string_col) == normalized_value)
            )
    return drop_filter_keys(rows)


def _newest_tournament_order() -> list[Column]:
    return [desc_nulls_last("competition_year"), asc_nulls_last("tournament_id")]


def _leaderboard_order() -> list[Column]:
    return [
        desc("points"),
        desc("goal_difference"),
        asc_nulls_last("team_name"),
        asc("team_id"),
    ]


def standings_listing(standings: DataFrame, **filters: FilterValue) -> DataFrame:
    """Return optionally filtered standings, sorted by newest tournament and then by group and rank."""
    return apply_filters(standings, **filters).orderBy(
        *_newest_tournament_order(), "group_id", "rank_in_group"
    )


def match_listing(
    match_center: DataFrame, team_id: str | None = None, **filters: FilterValue
) -> DataFrame:
    """Return optionally filtered matches, sorted by newest year and then by date.

    ``team_id`` must exactly equal the home or away team id.
    """
    if team_id is not None:
        match_center = match_center.filter(
            (col("home_team_id") == team_id) | (col("away_team_id") == team_id)
        )
    sort_order = [
        desc_nulls_last("competition_year"),
        asc_nulls_last("match_date"),
        asc_nulls_last("match_id"),
    ]
    return apply_filters(match_center, **filters).orderBy(*sort_order)


def get_match_detail(match_center: DataFrame, match_id: str) -> DataFrame:
    """Look up a match by its exact id."""
    return match_center.filter(col("match_id") == match_id)


def build_team_leaderboard(
    performance: DataFrame, team_id: FilterValue = None, **filters: FilterValue
) -> DataFrame:
    """Rank teams by performance within each tournament. The ``team_id`` filter is applied after ranking."""
    rank = row_number().over(
        Window.partitionBy(*TOURNAMENT_KEY).orderBy(*_leaderboard_order())
    )
    ranked = apply_filters(performance, **filters).withColumn(
        "leaderboard_place", rank.cast("long")
    )
    return apply_filters(ranked, team_id=team_id).orderBy(
        *_newest_tournament_order(), "leaderboard_place"
    )


def list_teams(
    performance: DataFrame, teams: DataFrame, **filters: FilterValue
) -> DataFrame:
    """Join the leaderboard to team metadata on id and name, sorted by newest year and then by best performance."""
    join_keys = ["team_id", "team_name"]
    metadata_cols = ["confederation", "country_code", "source_name"]
    return (
        skew_aware_join(
            build_team_leaderboard(performance, **filters),
            teams.select(*join_keys, *metadata_cols),
            join_keys,
            nulls_match=True,
        )
        .select(
            *drop_filter_keys(performance).columns, *metadata_cols, "leaderboard_place"
        )
        .orderBy(desc("competition_year"), *_leaderboard_order(), "tournament_id")
    )


def get_team_detail(
    teams: DataFrame,
    performance: DataFrame,
    matches: DataFrame,
    team_id: str | None = None,
) -> DataFrame:
    """Return one row per registered team, or only for ``team_id``, with its match count across all stages.

    ``performances`` holds the team's group-stage records, sorted by newest year and then by best performance. It is
    empty if the team has no group matches.
    """
    appearances = matches.select(
        "match_id",
        explode(array_distinct(array("home_team_id", "away_team_id"))).alias("team_id"),
    )
    input_dfs = [teams, performance.drop("team_name"), appearances]
    if team_id is not None:
        input_dfs = [df.filter(col("team_id") == team_id) for df in input_dfs]
    teams, performance, appearances = input_dfs
    match_counts = appearances.groupBy("team_id").agg(
        count("match_id").alias("match_count")
    )
    sort_key = expr(
        "struct(-competition_year, -points, -goal_difference, tournament_id)"
    )
    record = struct(*performance.drop("team_id").columns).alias("record")
    sorted_records = sort_array(collect_list(struct(sort_key, record)))["record"]
    return (
        teams.join(match_counts, "team_id", "left")
        .join(
            performance.groupBy("team_id").agg(sorted_records.alias("performances")),
            "team_id",
            "left",
        )
        .fillna(0, ["match_count"])
        .withColumn("performances", coalesce("performances", array()))
        .orderBy("team_id")
    )


def build_tournament_catalog(matches: DataFrame) -> DataFrame:
    """Return one row per tournament, name and source, with match counts, date range and tournament-wide group count."""
    grouping_cols = [
        "tournament_id",
        "competition_name",
        "competition_year",
        "source_name",
    ]
    is_tournament_total = col("is_whole") == 1
    group_count = F.max(when(is_tournament_total, col("groups"))).over(
        Window.partitionBy(*TOURNAMENT_KEY)
    )
    return (
        matches.groupingSets([grouping_cols, list(TOURNAMENT_KEY)], *grouping_cols)
        .agg(
            count("match_id").alias("match_count"),
            count_if(upper("status").isin(*FINISHED_STATUSES)).alias(
                "finished_match_count"
            ),
            F.min("match_date").alias("first_match_date"),
            F.max("match_date").alias("last_match_date"),
            count_distinct("group_id").alias("groups"),
            grouping("source_name").alias("is_whole"),
        )
        .withColumn("groups_present", group_count)
        .filter(~is_tournament_total)
        .drop("groups", "is_whole")
        .orderBy(*_newest_tournament_order())
    )


def tournament_options(matches: DataFrame) -> DataFrame:
    """Return the distinct tournaments available for selection, newest first."""
    return (
        matches.select(*TOURNAMENT_KEY)
        .dropna()
        .distinct()
        .orderBy(*_newest_tournament_order())
    )


def tournament_summary(standings: DataFrame) -> DataFrame:
    """Count the standings rows, groups and teams per tournament."""
    return standings.groupBy(*TOURNAMENT_KEY).agg(
        count("*").alias("standings_rows"),
        count_distinct("group_id").alias("groups_generated"),
        count_distinct("team_id").alias("teams_in_state"),
    )


def _count_matches(matches: DataFrame, *grouping_cols: str) -> DataFrame:
    tournament_matches = matches.dropna(subset=list(TOURNAMENT_KEY))
    return tournament_matches.groupBy(*TOURNAMENT_KEY, *grouping_cols).agg(
        count("match_id").alias("match_count")
    )


def build_tournament_overview(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Combine each tournament's match count with its standings summary, using zeros if it has no standings."""
    return combine_counts(
        [_count_matches(matches), tournament_summary(standings)], TOURNAMENT_KEY
    ).orderBy(*_newest_tournament_order())


def matches_by_status(matches: DataFrame) -> DataFrame:
    """Count each tournament's matches by raw status value, largest count first."""
    return _count_matches(matches, "status").orderBy(
        *_newest_tournament_order(), desc("match_count"), "status"
    )


def filter_options(match_center: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of ``columns`` per tournament, as strings. Unknown columns yield no rows."""

    def build_option(name: str) -> Column:
        value = (
            col(name).cast("string") if name in match_center.columns else null_text()
        )
        return struct(lit(name).alias("column_name"), value.alias("option_value"))

    options = match_center.select(
        *TOURNAMENT_KEY, inline(array(*map(build_option, columns)))
    )
    return (
        options.dropna()
        .distinct()
        .orderBy(*_newest_tournament_order(), "column_name", "option_value")
    )


def build_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row of summary metrics from the event log, model tables, standings and nested quality report."""
    standings_counts = tables["state_group_standings"].agg(
        count("*").alias("standings_rows"),
        count_distinct("tournament_id").alias("tournaments_found"),
        count_distinct("tournament_id", "group_id").alias("groups_generated"),
    )
    played_count = filter_group_matches(tables["fact_match"]).agg(
        count_if("played").alias("finished_group_stage_matches_used")
    )
    check_counts = tables["quality_report"].select(
        col("summary.passed_checks").alias("quality_checks_passed"),
        col("summary.failed_checks").alias("quality_checks_failed"),
    )
    row_counts = [
        tables[table].agg(count("*").alias(name))
        for name, table in _SUMMARY_COUNT_TABLES.items()
    ]
    return combine_counts([*row_counts, standings_counts, played_count, check_counts])

"""Knockout brackets.

Until a side of a knockout match is known, it is written as a slot: ``1A`` for the winner of group A, ``3A/B`` for a
third-placed team from one of those groups, ``W13`` and ``L13`` for the winner and the loser of match number 13.

Results come from three origins: the log, and each provider's landed documents. Team ids differ between them, so each
origin's results are resolved independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.football import winner_by_score
from touchline.functions.text import normalize_code
from touchline.operators.analytics import seeding
from touchline.operators.analytics.seeding import EDITION_KEY, LOG, SIDES
from touchline.operators.core.graphs import shortest_paths
from touchline.operators.core.relational import (
    first_per_key,
    skew_aware_join,
    without_broadcast,
    union_all,
)
from touchline.operators.feeds import schedule
from touchline.operators.feeds.providers import latest_matches, provider_matches
from touchline.operators.model.matches import fact_match
from touchline.operators.model.standings import is_cancelled, is_in_group, is_played
from touchline.schemas import FACT_MATCH, INT, make_struct
from touchline.sources.scratch import Workspace, checkpoint, materialize
from touchline.vocabulary import PROVIDERS

FINAL_STAGES = ("FINAL",)
THIRD_PLACE_STAGES = ("THIRD PLACE", "MATCH FOR THIRD PLACE")

_ORIGINS = (LOG, *PROVIDERS)
_KNOCKOUT_MATCH_SCHEMA = make_struct(
    FACT_MATCH, match_no=INT, home_penalties=INT, away_penalties=INT
)
_SLOT_PATTERN = r"^(\d[A-Z](/[A-Z])*|[WL]\d+)\z"


def winner_paths(scheduled_matches: DataFrame) -> DataFrame:
    """Return every later match that a match's winner can reach and the minimum wins needed, per schedule document."""
    fixtures = checkpoint(
        scheduled_matches.select(
            "doc_id", "item_no", "stage", "home_team_id", "away_team_id"
        )
    )
    sides = fixtures.select(
        "doc_id",
        "item_no",
        explode(array("home_team_id", "away_team_id")).alias("side"),
    )
    source_match_no = regexp_extract("side", r"^W(\d+)\z", 1).try_cast("int")
    edges = sides.select(
        "doc_id", source_match_no.alias("start"), col("item_no").alias("end")
    ).join(
        fixtures.withColumnRenamed("item_no", "start"), ["doc_id", "start"], "left_semi"
    )
    paths = shortest_paths(edges, ["doc_id"]).withColumnsRenamed(
        {"start": "from_item", "end": "to_item", "steps": "wins_needed"}
    )
    stages = fixtures.selectExpr("doc_id", "item_no AS to_item", "stage AS to_stage")
    return skew_aware_join(paths, stages, ["doc_id", "to_item"], "inner")


def bracket_matches(
    log: DataFrame, documents: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each tournament's numbered fixtures and known results, one row per origin and match.

    The origin ``log`` merges the log with each dataset's latest schedule. The match number comes from the match's
    events, falling back to its position in a schedule; it is never inferred from any other id. A provider's matches
    belong to the tournament of the schedule in the same dataset. ``state`` is played, cancelled or pending.
    """
    logged = fact_match(
        union_all([log, schedule.latest_match_events(documents)]),
        rules,
        _KNOCKOUT_MATCH_SCHEMA,
    )
    schedule_no = regexp_extract("match_id", r"-(\d{1,9})\z", 1).try_cast("int")
    match_no = coalesce(
        "match_no",
        when(col("match_id").startswith(schedule.MATCH_ID_PREFIX), schedule_no),
    )
    logged = logged.dropna(subset=["match_id", "tournament_id"])
    logged = logged.withColumns({"origin": lit(LOG), "match_no": match_no})
    provider_results = latest_matches(provider_matches(documents)).withColumns(
        {
            "origin": col("source_name"),
            "tournament_id": schedule.dataset_tournament_id(),
        }
    )
    return union_all([logged, provider_results]).select(
        *(*EDITION_KEY, "match_id", "match_no"),
        when(
            is_in_group(), regexp_replace(normalize_code("group_id"), "^GROUP[ _]", "")
        ).alias("group_label"),
        *("home_team_id", "away_team_id"),
        when(is_played(), "played")
        .when(is_cancelled(), "cancelled")
        .otherwise("pending")
        .alias("state"),
        *(
            "home_score",
            "away_score",
            "home_penalties",
            "away_penalties",
            "winner_team_id",
            "stage",
            "match_date",
        ),
    )


def bracket_state(
    matches: DataFrame, teams: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per knockout slot in the ``bracket_matches`` output, with the team that qualified for it.

    ``team_id`` is set once the slot is decided: by a complete group, by all groups for a pooled third place, or by a
    played match. It comes from the first ``origin`` that resolves it: the log, then each provider. Until then,
    ``projected_team_id`` holds the team that would take a group's slot on current standings. A slot that references
    a missing or duplicated match number stays open.
    """
    bracket, assignments = _resolve_bracket(materialize(matches), teams, rules)
    stack_args = ", ".join(f"'{side}', {side}_slot, {side}" for side in SIDES)
    slots = bracket.selectExpr(
        *EDITION_KEY,
        "match_id",
        "match_no",
        "stage",
        f"stack(2, {stack_args}) AS (side, slot, team_id)",
    )
    projections = assignments.filter("NOT pooled").selectExpr(
        "origin", "match_id", "side", "team_id AS projected_team_id"
    )
    slots = slots.filter("slot IS NOT NULL").join(
        without_broadcast(projections), ["origin", "match_id", "side"], "left"
    )
    priority_order = (
        isnull("team_id"),
        isnull(coalesce("team_id", "projected_team_id")),
        _origin_rank(),
    )
    return first_per_key(slots, ["match_id", "side"], *priority_order).selectExpr(
        *("tournament_id", "match_id", "match_no", "stage", "side", "slot", "team_id"),
        "coalesce(team_id, projected_team_id) AS projected_team_id",
        "nvl2(team_id, 'FILLED', nvl2(projected_team_id, 'PROJECTED', 'OPEN')) AS slot_status",
        "nvl2(coalesce(team_id, projected_team_id), origin, NULL) AS origin",
    )


def honours(
    matches: DataFrame,
    teams: DataFrame,
    rules: Rules = DEFAULT_RULES,
    final_stages: Sequence[str] = FINAL_STAGES,
    third_place_stages: Sequence[str] = THIRD_PLACE_STAGES,
) -> DataFrame:
    """Return ``(tournament_id, place, team_id, match_id)`` for each tournament's top four, from ``bracket_matches``.

    The final decides places 1 and 2, and the third-place match 3 and 4. Stage comparison ignores case and surrounding
    whitespace, and treats ``_`` as a space. A match's places are omitted if the tournament has several matches of that
    kind, or if the match is undecided or missing a team. Teams and results are resolved as in ``bracket_state``.
    """

    def is_in_stages(stages: Sequence[str]) -> Column:
        return replace(normalize_code("stage"), lit("_"), lit(" ")).isin(
            [stage.upper() for stage in stages]
        )

    matches = materialize(matches)
    winner_place = when(is_in_stages(final_stages), 1).when(
        is_in_stages(third_place_stages), 3
    )
    bracket, _ = _resolve_bracket(matches, teams, rules, winner_place.isNotNull())
    # Cyclic slot references can put the same team on both sides. Its real opponent is then unknown.
    bracket = bracket.withColumn(
        "away", expr("nvl2(coalesce(home_slot, away_slot), nullif(away, home), away)")
    )
    first_non_null_aggs = [
        min_by(name, when(isnotnull(name), _origin_rank())).alias(name)
        for name in (*SIDES, "home_won")
    ]
    by_place = (
        bracket.withColumn("place", winner_place)
        .dropna(subset="place")
        .groupBy("tournament_id", "place")
    )
    outcomes = by_place.agg(
        F.min("match_id").alias("match_id"),
        F.max("match_id").alias("last"),
        *first_non_null_aggs,
    )
    places_expr = "stack(2, place, IF(home_won, home, away), place + 1, IF(home_won, away, home)) AS (place, team_id)"
    return (
        outcomes.filter("match_id = last")
        .dropna()
        .selectExpr("tournament_id", places_expr, "match_id")
    )


def _resolve_bracket(
    matches: DataFrame,
    teams: DataFrame,
    rules: Rules,
    include_condition: Column | bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return each origin's knockout matches, resolved as far as its results allow, and its ``slot_assignments``."""
    rankings = materialize(seeding.group_rankings(matches, teams, rules))
    assignments = materialize(seeding.slot_assignments(matches, rankings, rules))
    # An origin that is missing some of a tournament's groups cannot determine the best third-placed teams.
    max_group_counts = rankings.groupBy("tournament_id").agg(
        F.max("lettered_groups").alias("most_groups")
    )
    is_confirmed = "decided AND (NOT pooled OR lettered_groups = most_groups)"
    confirmed = skew_aware_join(
        assignments, without_broadcast(max_group_counts), ["tournament_id"]
    ).filter(is_confirmed)
    return (
        _propagate_results(
            _knockout_ties(matches, confirmed, include_condition),
            _knockout_results(matches),
        ),
        assignments,
    )


def _origin_rank() -> Column:
    return array_position(lit(list(_ORIGINS)), col("origin"))


def _is_slot(side: str) -> Column:
    """Return whether a side is a slot placeholder, including a malformed one that will never resolve to a team."""
    return coalesce(normalize_code(f"{side}_team_id").rlike(_SLOT_PATTERN), lit(False))


def _is_team(side: str) -> Column:
    return ~_is_slot(side) & (normalize_code(f"{side}_team_id") != "")


def _knockout_ties(
    matches: DataFrame, assignments: DataFrame, include_condition: Column | bool
) -> DataFrame:
    """Return the log's knockout matches once per origin, with that origin's assigned teams in ``home`` and ``away``.

    ``number`` is the match number if it is unique within the tournament. A group match that is included only through
    ``include_condition`` has no number, so its result fills no slots.
    """
    logged = matches.filter(col("origin") == LOG)
    match_no_counts = logged.groupBy("tournament_id", "match_no").count()
    logged = logged.withColumn(
        "is_knockout", col("group_label").isNull() | _is_slot("home") | _is_slot("away")
    )
    knockouts = logged.filter(col("is_knockout") | include_condition)
    origins = matches.groupBy("tournament_id").agg(
        collect_set("origin").alias("origins")
    )
    home_won_expr = "CASE WHEN home_score <> away_score THEN home_score > away_score"
    home_won_expr += " WHEN home_penalties <> away_penalties THEN home_penalties > away_penalties END"
    knockouts = skew_aware_join(
        knockouts, without_broadcast(match_no_counts), ["tournament_id", "match_no"]
    )
    bracket = skew_aware_join(
        knockouts, without_broadcast(origins), ["tournament_id"]
    ).select(
        *(
            "tournament_id",
            explode("origins").alias("origin"),
            "match_id",
            "match_no",
            "stage",
        ),
        expr("IF(count = 1 AND is_knockout, match_no, NULL) AS number"),
        expr(f"IF(state = 'played', {home_won_expr}, NULL) AS home_won"),
        expr("IF(state = 'played', winner_team_id, NULL) AS written_winner"),
        *[
            when(_is_slot(side), col(f"{side}_team_id")).alias(f"{side}_slot")
            for side in SIDES
        ],
        *[when(_is_team(side), col(f"{side}_team_id")).alias(side) for side in SIDES],
    )
    for side in SIDES:
        bracket = _assign_side(
            bracket,
            side,
            assignments.filter(col("side") == side).select(
                "origin", "match_id", "team_id"
            ),
        )
    return bracket


def _assign_side(bracket: DataFrame, side: str, assignments: DataFrame) -> DataFrame:
    """Fill a null side with ``team_id`` from ``assignments``, using all of its other columns as the join key."""
    joined = skew_aware_join(
        bracket, without_broadcast(assignments), assignments.drop("team_id").columns
    )
    return joined.withColumn(side, coalesce(side, "team_id")).drop("team_id")


def _knockout_results(matches: DataFrame) -> DataFrame:
    """Return the winner of the latest played knockout match for each pair of teams, per tournament and origin."""
    played = matches.filter("group_label IS NULL AND state = 'played'").select(
        *EDITION_KEY,
        sort_array(array("home_team_id", "away_team_id")).alias("pairing"),
        coalesce(winner_by_score(), "winner_team_id").alias("pairing_winner"),
        struct("match_date", "match_id").alias("recency"),
    )
    return played.groupBy(*EDITION_KEY, "pairing").agg(
        max_by("pairing_winner", "recency").alias("pairing_winner")
    )


def _propagate_results(bracket: DataFrame, results: DataFrame) -> DataFrame:
    """Propagate winners and losers into the slots that reference them until no more slots resolve.

    This takes one iteration per level of the deepest bracket. Slots are only ever filled, so the loop also terminates
    on an invalid, cyclic bracket.
    """
    with Workspace(bracket.sparkSession) as workspace:
        results, previous_count = workspace.store(results), 0
        bracket = workspace.store(_with_outcomes(bracket, results))
        while (
            resolved_count := (assignments := _winners_and_losers(bracket)).count()
        ) > previous_count:
            updated, previous_count = bracket, resolved_count
            for side in SIDES:
                updated = _assign_side(
                    updated, side, assignments.withColumnRenamed("slot", f"{side}_slot")
                )
            bracket = workspace.replace(bracket, _with_outcomes(updated, results))
        return workspace.keep(bracket)


def _with_outcomes(bracket: DataFrame, results: DataFrame) -> DataFrame:
    """Set ``home_won`` from the match's own score, shoot-out or winner, or else from a result between its teams."""
    pairing = when(expr("home <> away"), sort_array(array("home", "away")))
    joined = skew_aware_join(
        bracket.withColumn("pairing", pairing),
        without_broadcast(results),
        [*EDITION_KEY, "pairing"],
    )
    home_won_fallbacks = [
        expr(
            f"CASE WHEN {winner} IN (home, home_slot) THEN true WHEN {winner} IN (away, away_slot) THEN false END"
        )
        for winner in ("written_winner", "pairing_winner")
    ]
    return joined.withColumn(
        "home_won", coalesce("home_won", *home_won_fallbacks)
    ).select(*bracket.columns)


def _winners_and_losers(bracket: DataFrame) -> DataFrame:
    decided = bracket.filter("number IS NOT NULL AND home_won IS NOT NULL")
    stack_args = "'W' || number, if(home_won, home, away), 'L' || number, if(home_won, away, home)"
    return decided.selectExpr(
        *EDITION_KEY, f"stack(2, {stack_args}) AS (slot, team_id)"
    ).filter("team_id IS NOT NULL")

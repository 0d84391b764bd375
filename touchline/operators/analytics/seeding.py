"""Assignment of group-stage teams to knockout slots, based on the output of ``bracket_matches``."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    every,
    explode,
    expr,
    inline,
    length,
    lit,
    row_number,
    sort_array,
    split,
    struct,
    substr,
)

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators.core.matching import lexicographic_max_matching
from touchline.operators.core.relational import skew_aware_join, without_broadcast
from touchline.operators.model.qualification import rank_third_place_teams
from touchline.operators.model.standings import (
    GROUP_KEY,
    STANDING_KEY,
    explode_group_match_sides,
    group_standings,
)
from touchline.sources.scratch import materialize

LOG = "log"
SIDES = ("home", "away")
# An edition is a tournament as reported by one origin.
EDITION_KEY = ("tournament_id", "origin")

_SLOT_ASSIGNMENT_COLUMNS = (
    *EDITION_KEY,
    "match_id",
    "side",
    "slot",
    "group_label",
    "team_id",
)
_ALPHABET_SIZE = 26


def knockout_seeding(
    matches: DataFrame, teams: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the slots decided by each origin's results, with the team assigned to each."""
    matches = materialize(matches)
    assignments = slot_assignments(
        matches, materialize(group_rankings(matches, teams, rules)), rules
    )
    return assignments.filter("decided").select(*_SLOT_ASSIGNMENT_COLUMNS)


def group_rankings(
    matches: DataFrame, teams: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each team's ``rank_in_group`` per edition, and whether it ``advances`` as a best third-placed team.

    A group is ``decided`` once every pair of its teams has a match and none is pending. No third-placed team advances
    until all groups of its edition are decided. Years are ignored, because an incorrect year would split a group.
    """
    edition_matches = matches.selectExpr(
        f"struct({', '.join(EDITION_KEY)}) AS tournament_id",
        "0 AS competition_year",
        "'Group ' || group_label AS group_id",
        "IF(state = 'played', 'FINISHED', NULL) AS status",
        *(
            "state",
            "group_label",
            "home_team_id",
            "away_team_id",
            "home_score",
            "away_score",
        ),
    )
    group_teams = (
        explode_group_match_sides(edition_matches)
        .groupBy(*STANDING_KEY, "group_label")
        .agg(
            expr("count(DISTINCT nullif(opponent_id, team_id)) AS opponents"),
            expr("any(state = 'pending') AS waits"),
        )
    )
    is_decided = expr("min(opponents) = count(*) - 1 AND NOT any(waits) AS decided")
    groups = materialize(group_teams.groupBy(*GROUP_KEY, "group_label").agg(is_decided))
    editions = groups.groupBy("tournament_id").agg(
        every("decided").alias("all_decided"),
        count_if(length("group_label") == 1).alias("lettered_groups"),
    )
    standings = materialize(
        group_standings(edition_matches, without_broadcast(teams), rules)
    )
    third_place_teams = rank_third_place_teams(standings, rules).select(
        *STANDING_KEY, "advances"
    )
    rankings = standings.join(
        without_broadcast(third_place_teams), list(STANDING_KEY), "left"
    )
    rankings = skew_aware_join(
        skew_aware_join(rankings, without_broadcast(groups), GROUP_KEY),
        without_broadcast(editions),
        ["tournament_id"],
    )
    return rankings.selectExpr(
        *(
            "tournament_id.*",
            "group_label",
            "team_id",
            "rank_in_group",
            "decided",
            "lettered_groups",
        ),
        "(advances AND all_decided) IS TRUE AS advances",
    )


def slot_assignments(
    matches: DataFrame, places: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the team currently assigned to each slot of the log's fixtures, per origin, and whether it is ``decided``.

    A direct slot such as ``2B`` takes the team with that rank in that group. The ``pooled`` slots, such as ``3A/B/F``,
    share the advancing third-placed teams that have no direct slot.
    """
    stack_args = ", ".join(f"'{side}', {side}_team_id" for side in SIDES)
    fixtures = matches.filter(col("origin") == LOG)
    slots = fixtures.selectExpr(
        "tournament_id", "match_id", f"stack(2, {stack_args}) AS (side, slot)"
    )
    direct_slots = slots.filter(col("slot").rlike(r"^\d[A-Z]\z"))
    pooled_slots = slots.filter(
        col("slot").rlike(rf"^{rules.qualifying_places + 1}[A-Z](/[A-Z])++\z")
    )
    rankings = places.filter(col("group_label").rlike(r"^[A-Z]\z"))
    rankings = rankings.withColumn("slot", concat("rank_in_group", "group_label"))
    direct_assignments = skew_aware_join(
        direct_slots, without_broadcast(rankings), ["tournament_id", "slot"], "inner"
    )
    direct_keys = direct_slots.select("tournament_id", "slot").distinct()
    unassigned_teams = skew_aware_join(
        rankings.filter("advances"),
        without_broadcast(direct_keys),
        direct_keys.columns,
        "left_anti",
    )
    pooled_assignments = _allocate_third_place_slots(
        pooled_slots, unassigned_teams.drop("slot")
    )
    return direct_assignments.select(
        *_SLOT_ASSIGNMENT_COLUMNS,
        "decided",
        "lettered_groups",
        lit(False).alias("pooled"),
    ).union(
        pooled_assignments.select(
            *_SLOT_ASSIGNMENT_COLUMNS, "decided", "lettered_groups", lit(True)
        )
    )


def _allocate_third_place_slots(
    pooled_slots: DataFrame, third_place_teams: DataFrame
) -> DataFrame:
    """Assign third-placed teams to slots that list their group, filling as many slots as possible.

    Earlier slots get earlier group letters. There are at most 26 letters, so a letter is never assigned beyond the
    first 26 slots that list it. Only those slots are collected, which bounds a tournament's row size regardless of how
    many slots it has.
    """
    slot_order = struct(
        "match_id", (col("side") == "away").alias("is_away"), "side", "slot"
    ).alias("turn")
    slot_letters = array_distinct(split(substr("slot", lit(2)), "/"))
    candidates = pooled_slots.select(
        "tournament_id", slot_order, explode(slot_letters).alias("letter")
    )
    slot_rank = row_number().over(
        Window.partitionBy("tournament_id", "letter").orderBy("turn")
    )
    top_candidates = candidates.withColumn("place", slot_rank).filter(
        col("place") <= _ALPHABET_SIZE
    )
    ordered_slots = top_candidates.groupBy("tournament_id").agg(
        sort_array(collect_set("turn")).alias("turns")
    )
    matching_inputs = third_place_teams.groupBy(*EDITION_KEY).agg(
        collect_list("group_label").alias("letters")
    )
    matching_inputs = matching_inputs.join(
        without_broadcast(ordered_slots), "tournament_id"
    )

    @arrow_udf("array<string>")
    def assign_groups(slot_lists: pa.Array, letter_lists: pa.Array) -> pa.Array:
        editions = zip(slot_lists.to_pylist(), letter_lists.to_pylist())
        matchings = [
            lexicographic_max_matching([set(slot) & set(letters) for slot in slots])
            for slots, letters in editions
        ]
        return pa.array(matchings, pa.list_(pa.string()))

    matched = matching_inputs.withColumn(
        "group_label", assign_groups("turns.slot", "letters")
    )
    assignments = matched.select(
        *EDITION_KEY, inline(arrays_zip("turns", "group_label"))
    )
    return assignments.select(*EDITION_KEY, "group_label", "turns.*").join(
        without_broadcast(third_place_teams), [*EDITION_KEY, "group_label"]
    )

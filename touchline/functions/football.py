"""Football-specific column expressions: statuses, winners, stages, event types and points."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    replace,
    substring_index,
    translate,
    upper,
    when,
)

from touchline.config import Rules
from touchline.functions.text import (
    ColumnOrName,
    normalize_code,
    empty_to_null,
    translate_values,
    strip,
)
from touchline.vocabulary import STATUS_CODES, id_prefix

_STATUS_BY_CODE = {
    code: status for status, codes in STATUS_CODES.items() for code in codes
}


def canonical_status(*codes: ColumnOrName) -> Column:
    """Return the status of the first recognized code, ignoring case and surrounding whitespace, or UNKNOWN."""
    return coalesce(
        *[translate_values(normalize_code(code), _STATUS_BY_CODE) for code in codes],
        lit("UNKNOWN"),
    )


def provider_id(provider: str, entity: str, raw_id: ColumnOrName) -> Column:
    """Add the provider and entity prefix to a raw id. Return null if the id is null."""
    return concat(lit(id_prefix(provider, entity)), raw_id)


def is_host(team_name: str, rules: Rules) -> Column:
    """Return whether the team name exactly matches a host, or false if the name is null."""
    return coalesce(col(team_name).isin(list(rules.hosts)), lit(False))


def winner_by_score() -> Column:
    """Return the id of the team with more goals in a match row, or null for a draw or a missing score."""
    home_score = col("home_score")
    away_score = col("away_score")
    return when(home_score > away_score, col("home_team_id")).when(
        away_score > home_score, col("away_team_id")
    )


def points_earned(rules: Rules) -> Column:
    """Compute a team's points from the ``scored`` and ``conceded`` columns. Return null if either is null."""
    return expr(f"""CASE WHEN scored > conceded THEN {rules.points_for_win:d}
                 WHEN scored = conceded THEN {rules.points_for_draw:d}
                 WHEN scored < conceded THEN {rules.points_for_loss:d} END""")


def stage_of_label(label: ColumnOrName) -> Column:
    """Derive the stage from a round label: ``Group B - 2`` gives GROUP_STAGE, ``Round of 16`` gives ROUND_OF_16."""
    return when(_is_group_label(label), "GROUP_STAGE").otherwise(
        translate(upper(label), " ", "_")
    )


def group_of_label(label: ColumnOrName) -> Column:
    """``Group B - 2`` gives B and ``Group Stage - 1`` gives Stage. A knockout label gives null."""
    group_name = replace(substring_index(label, "-", 1), lit("Group"))
    return when(_is_group_label(label), empty_to_null(strip(group_name)))


def _is_group_label(label: ColumnOrName) -> Column:
    return lower(label).contains("group")


def in_match_event_type(
    provider_type: ColumnOrName, provider_detail: ColumnOrName
) -> Column:
    """Map a provider's cleaned type and detail to an event log type. Return null for an unmapped pair."""
    event_type = upper(provider_type)
    detail = upper(provider_detail)
    return (
        when(event_type == "GOAL", "GOAL_SCORED")
        .when(
            event_type == "CARD",
            translate_values(
                detail, {"YELLOW CARD": "YELLOW_CARD", "RED CARD": "RED_CARD"}
            ),
        )
        .when(
            event_type.isin("SUBST", "SUBSTITUTION") & detail.isNull(), "SUBSTITUTION"
        )
    )

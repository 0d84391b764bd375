"""Entity resolution for teams and matches that have different ids in different sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    sort_array,
    substring,
)

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.text import normalize_code, has_text, strip
from touchline.functions.times import parse_date
from touchline.operators.core.edit_distance import find_similar_pairs
from touchline.operators.core.graphs import connected_components
from touchline.operators.core.relational import salted_join, skew_aware_join
from touchline.operators.model.payloads import source_priority_expr
from touchline.operators.model.standings import is_played
from touchline.operators.model.teams import extract_team_registrations
from touchline.sources.scratch import checkpoint

_TEAM_ID_COLUMNS = ("home_team_id", "away_team_id")
_FIXTURE_KEY = (*_TEAM_ID_COLUMNS, "day")


def team_keys(log: DataFrame) -> DataFrame:
    """Return the distinct ``(team_id, name_key, code_key)`` of all registrations, normalizing case and whitespace."""
    name_key = strip(regexp_replace(lower("team_name"), r"(?U)\s+", " "))
    return (
        extract_team_registrations(log)
        .filter(has_text(strip("team_id")))
        .select(
            "team_id",
            name_key.alias("name_key"),
            normalize_code("country_code").alias("code_key"),
        )
        .distinct()
    )


def build_identity_map(log: DataFrame) -> DataFrame:
    """Map each team id to the smallest id that it is transitively linked to through shared names or codes.

    Ids that share a key are each linked to the smallest id with that key, rather than pairwise.
    """
    keys = checkpoint(team_keys(log))
    unpivoted_keys = keys.unpivot(
        "team_id", ["name_key", "code_key"], "kind", "key"
    ).filter("key <> ''")
    min_ids = unpivoted_keys.groupBy("kind", "key").agg(F.min("team_id").alias("b"))
    edges = skew_aware_join(
        unpivoted_keys.withColumnRenamed("team_id", "a"),
        min_ids,
        ["kind", "key"],
        "inner",
    )
    components = connected_components(edges).withColumnsRenamed(
        {"node": "team_id", "root": "canonical_team_id"}
    )
    component_sizes = components.groupBy("canonical_team_id").agg(
        (count("*") + 1).alias("linked_ids")
    )
    mapping = (
        keys.select("team_id")
        .distinct()
        .join(components, "team_id", "left")
        .withColumn("canonical_team_id", coalesce("canonical_team_id", "team_id"))
    )
    return skew_aware_join(mapping, component_sizes, ["canonical_team_id"]).fillna(
        {"linked_ids": 1}
    )


def find_similar_names(log: DataFrame) -> DataFrame:
    """Return pairs of name keys within edit distance 2, which may be typos that the identity map misses."""
    names = (
        team_keys(log)
        .select(col("name_key").alias("text"))
        .filter("text <> ''")
        .distinct()
    )
    return find_similar_pairs(names).withColumnsRenamed(
        {"text_a": "name_a", "text_b": "name_b"}
    )


def match_links(matches: DataFrame, identities: DataFrame) -> DataFrame:
    """Return pairs of matches from different sources with the same home and away teams, at most a day apart.

    Each match first looks up the other sources that list its fixture, so that the source can be part of the join key.
    The cost therefore scales with the number of links. The join is salted in case two sources both have many
    duplicates of one fixture.
    """
    listings = checkpoint(_match_listings(matches, identities))
    other_listings = listings.withColumnsRenamed(
        {name: f"other_{name}" for name in ("match_id", "source_name", "score")}
    )
    candidates = checkpoint(
        _with_other_sources(listings).filter("source_name < other_source_name")
    )
    return salted_join(
        candidates, other_listings, [*_FIXTURE_KEY, "other_source_name"]
    ).select(
        least("match_id", "other_match_id").alias("match_a"),
        greatest("match_id", "other_match_id").alias("match_b"),
        F.abs("shift").alias("days_apart"),
        (col("score") == col("other_score")).alias("scores_agree"),
    )


def unify_matches(
    matches: DataFrame, identities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate matches into one row per connected component of ``match_links``, with canonical team ids.

    Match attributes come from the highest-priority member, and the result from the highest-priority played member. A
    match is ``disputed`` if its played members have different scores. The full set of links is never built: each match
    is linked only to the smallest match id of every other source that has its fixture, which gives the same components.
    """
    matches = checkpoint(matches.filter("match_id IS NOT NULL"))
    identities = checkpoint(identities)
    links = _with_other_sources(checkpoint(_match_listings(matches, identities)))
    components = connected_components(
        links.selectExpr("match_id AS a", "first_other_id AS b")
    )
    members = matches.join(
        components.withColumnRenamed("node", "match_id"), "match_id", "left"
    ).withColumns(
        {
            "place": expr(
                f"struct({source_priority_expr(rules)} AS source_rank, match_id)"
            ),
            "unplayed": ~is_played(),
        }
    )
    attribute_columns = ", ".join(
        [
            "match_id",
            "source_name",
            "tournament_id",
            "competition_year",
            "match_date",
            *_TEAM_ID_COLUMNS,
        ]
    )
    result_expr = "struct(status, home_score, away_score, match_id AS result_match_id)"
    played_score = expr("IF(unplayed, NULL, struct(home_score, away_score))")
    merged = members.groupBy(coalesce("root", "match_id")).agg(
        expr(f"min_by(struct({attribute_columns}), place) AS first"),
        expr("min_by(stadium, place) FILTER (WHERE stadium IS NOT NULL) AS stadium"),
        expr(f"min_by({result_expr}, struct(unplayed, place)) AS result"),
        (~F.min(played_score).eqNullSafe(F.max(played_score))).alias("disputed"),
        sort_array(collect_list("place"))["match_id"].alias("member_ids"),
    )
    return _with_canonical_sides(
        merged.select("first.*", "stadium", "result.*", "disputed", "member_ids"),
        identities,
    )


def _match_listings(matches: DataFrame, identities: DataFrame) -> DataFrame:
    listings = matches.select(
        "match_id",
        "source_name",
        *_TEAM_ID_COLUMNS,
        parse_date(substring("match_date", 1, 10)).alias("day"),
        concat("home_score", lit(":"), "away_score").alias("score"),
    )
    return _with_canonical_sides(
        listings.dropna(subset=["match_id", "day"]), identities, "inner"
    )


def _with_canonical_sides(
    matches: DataFrame, identities: DataFrame, how: str = "left"
) -> DataFrame:
    for side in _TEAM_ID_COLUMNS:
        joined = skew_aware_join(
            matches,
            identities.select(col("team_id").alias(side), "canonical_team_id"),
            [side],
            how,
        )
        matches = joined.withColumn(side, coalesce("canonical_team_id", side)).drop(
            "canonical_team_id"
        )
    return matches


def _with_other_sources(listings: DataFrame) -> DataFrame:
    """Join each listing to the other sources that have its fixture ``shift`` days away. ``day`` becomes their date."""
    shifted = listings.withColumn("shift", explode(lit([-1, 0, 1]))).withColumn(
        "day", date_add("day", "shift")
    )
    by_source = listings.groupBy(
        *_FIXTURE_KEY, col("source_name").alias("other_source_name")
    )
    sources = by_source.agg(F.min("match_id").alias("first_other_id"))
    return skew_aware_join(shifted, sources, _FIXTURE_KEY, "inner").filter(
        "source_name <> other_source_name"
    )

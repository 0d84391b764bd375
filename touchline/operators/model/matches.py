"""The match and match-event fact tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from touchline.config import DEFAULT_RULES, Rules
from touchline.functions.text import empty_to_null, quoted
from touchline.operators.core.relational import first_per_key
from touchline.operators.model.payloads import (
    decode,
    decode_valid_payloads,
    precedence_sort_key,
)
from touchline.schemas import FACT_MATCH, FACT_MATCH_EVENT, drop_fields
from touchline.vocabulary import IN_MATCH_TYPES, LIFECYCLE_TYPES

_ENVELOPE_COLUMNS = ("event_id", "match_id", "event_type", "source_name")


def match_reports(
    log: DataFrame, rules: Rules = DEFAULT_RULES, schema: StructType = FACT_MATCH
) -> DataFrame:
    """Extract the match fields in ``schema`` from each schedule, start or finish event with a valid payload.

    ``step`` is 0, 1 or 2 respectively. Within a source priority, a later step sorts first by ``precedence``.
    """
    step_expr = (
        f"int(array_position(array({quoted(*LIFECYCLE_TYPES)}), event_type) - 1)"
    )
    reports = decode_valid_payloads(
        log.filter(col("event_type").isin(*LIFECYCLE_TYPES)),
        drop_fields(schema, "source_name"),
        "source_name",
        expr(f"{step_expr} AS step"),
        precedence_sort_key(rules, preference=f"-{step_expr}"),
    )
    status = coalesce(empty_to_null("status"), lit("SCHEDULED")).alias("status")
    return reports.select(
        *[status if name == "status" else name for name in schema.names],
        "step",
        "precedence",
    )


def rank_reports(reports: DataFrame, *extra_keys: str) -> DataFrame:
    """Drop redundant reports and add ``place``, the rank of each remaining report by precedence within its match.

    Among reports with the same step and non-null columns, only the first can contribute a value. Deduplicating them
    before partitioning by match leaves a few rows per match, even for a match with millions of events.
    """
    with_bitmask = reports.withColumn("shape", _report_bitmask(reports))
    deduplicated = first_per_key(
        with_bitmask, ["match_id", "shape", *extra_keys], "precedence"
    )
    return deduplicated.withColumn(
        "place", row_number().over(Window.partitionBy("match_id").orderBy("precedence"))
    )


def _columns_to_merge(reports: DataFrame) -> list[str]:
    return [
        name
        for name in reports.columns
        if name not in ("match_id", "step", "precedence")
    ]


def _report_bitmask(reports: DataFrame) -> Column:
    """Return a bitmask with one bit set for each non-null column of a report and one for its step."""
    bit_positions = enumerate(_columns_to_merge(reports), len(LIFECYCLE_TYPES))
    non_null_bits = [
        f"if({name} IS NULL, 0, {1 << bit})" for bit, name in bit_positions
    ]
    return expr(" + ".join(["shiftleft(1, step)", *non_null_bits]))


def merge_match_reports(reports: DataFrame) -> DataFrame:
    """Merge reports into one row per match, taking each column's first non-null value by precedence.

    The highest step reported by any source overrides the status. ``evidence`` holds the reports that contributed a
    new column or step, so its size is bounded by the number of columns and steps. This supports incremental merges:
    merging the evidence with later reports gives the same row as merging all reports.
    """
    window = Window.partitionBy("match_id").orderBy("precedence")
    preceding_rows, all_rows = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    ranked = rank_reports(reports).withColumn(
        "known", coalesce(bit_or("shape").over(preceding_rows), lit(0))
    )
    contributing_report = when(expr("shape & ~known <> 0"), struct(*reports.columns))
    merged = ranked.select(
        *("match_id", "place"),
        *[
            first(name, ignorenulls=True).over(all_rows).alias(name)
            for name in _columns_to_merge(reports)
        ],
        F.max("step").over(all_rows).alias("step"),
        collect_list(contributing_report).over(all_rows).alias("evidence"),
    )
    status = expr("CASE step WHEN 2 THEN 'FINISHED' WHEN 1 THEN 'LIVE' ELSE status END")
    return merged.filter("place = 1").withColumn("status", status).drop("place", "step")


def fact_match(
    log: DataFrame, rules: Rules = DEFAULT_RULES, schema: StructType = FACT_MATCH
) -> DataFrame:
    """Build one row per match, merged per column, so the score, teams and venue can come from different events."""
    return merge_match_reports(match_reports(log, rules, schema)).drop("evidence")


def fact_match_event(log: DataFrame) -> DataFrame:
    """Build one typed row per in-match event. Duplicates are kept, and a malformed payload yields null fields."""
    events = log.filter(col("event_type").isin(*IN_MATCH_TYPES))
    return decode(
        events, drop_fields(FACT_MATCH_EVENT, *_ENVELOPE_COLUMNS), *_ENVELOPE_COLUMNS
    ).select(*FACT_MATCH_EVENT.names)


def explode_match_sides(matches: DataFrame) -> DataFrame:
    """Return two rows per match, adding ``team_id``, ``opponent_id``, ``is_home``, ``scored`` and ``conceded``."""
    return matches.selectExpr(
        "*",
        """stack(2, home_team_id, away_team_id, true, bigint(home_score), bigint(away_score),
                    away_team_id, home_team_id, false, bigint(away_score), bigint(home_score))
           AS (team_id, opponent_id, is_home, scored, conceded)""",
    )

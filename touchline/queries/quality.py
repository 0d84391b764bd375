"""Data quality and profiling queries for the feeds, the event log and the model."""

from pyspark.sql import DataFrame, SparkSession

from touchline.config import DEFAULT_RULES, Rules
from touchline.operators.model.matches import fact_match_event
from touchline.operators.quality import checks, feed_checks, profiles, schedules
from touchline.operators.quality.report import explode_report_checks
from touchline.plans import stages
from touchline.plans.concurrency import run_concurrently
from touchline.queries.model import dim_team, fact_match
from touchline.sources.outputs import OutputFolder
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def _read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name) for name in feed_checks.BUSINESS_KEYS
    }


def _materialize_events_for_checks(event_log: DataFrame) -> DataFrame:
    """Materialize only the match event columns that the checks read. All other columns are returned as null."""
    events = fact_match_event(event_log)
    return materialize(events.select("event_id", "match_id", "team_id")).to(
        events.schema.toNullable()
    )


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live-feed records that are missing a required field."""
    return feed_checks.find_missing_fields(_read_feeds(spark, data_dir))


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every duplicate occurrence of a business key in the live feed."""
    return feed_checks.find_duplicate_keys(_read_feeds(spark, data_dir))


def event_log_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality violations in the event log and its match events."""
    event_log = _log(spark, data_dir)
    return checks.find_log_violations(
        event_log, fact_match_event(event_log), dim_team(spark, data_dir)
    )


def match_standings_violations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return data quality violations in matches and standings."""
    tables = stages.replay_log(_log(spark, data_dir), rules)
    return checks.find_model_violations(
        tables["fact_match"], tables["state_group_standings"], rules
    )


def group_schedule_violations(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    group_size: int = 4,
) -> DataFrame:
    """Return the groups, teams and pairs whose fixtures do not form a single round robin of ``group_size`` teams."""
    return schedules.find_schedule_violations(
        fact_match(spark, data_dir, rules), group_size
    )


def provider_violations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return data quality violations in provider-sourced teams and matches."""
    violations = checks.find_provider_violations(
        fact_match(spark, data_dir, rules), dim_team(spark, data_dir, rules)
    )
    return violations.drop("status")


def normalization_run_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run recorded both provider normalizations and that neither failed."""
    return checks.check_normalization_runs(
        read_table(spark, data_dir, "ingestion_runs")
    )


def match_source_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return match fields that conflict across sources, along with the value selected by the merge."""
    return profiles.find_source_conflicts(_log(spark, data_dir), rules)


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in event log payloads to detect schema drift in a source."""
    return profiles.profile_payloads(_log(spark, data_dir))


def approx_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of events, matches and players per source, by month and overall."""
    return profiles.estimate_source_coverage(_log(spark, data_dir))


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of live-feed latency per event type."""
    return profiles.estimate_feed_latency(
        read_table(spark, data_dir, "feed_match_events")
    )


def source_contribution_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return a report of each source's contribution to the event log and the model."""
    inputs = {
        "event_log": _log(spark, data_dir),
        "dim_team": dim_team(spark, data_dir, rules),
        "fact_match": fact_match(spark, data_dir, rules),
    }
    return stages.build_contribution_report(OutputFolder(spark, output_dir, inputs))


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run all 23 checks, save the report, and return one row per check."""
    event_log = _log(spark, data_dir)
    inputs, events = run_concurrently(
        spark,
        lambda: stages.replay_log(event_log, rules),
        lambda: _materialize_events_for_checks(event_log),
    )
    inputs |= {
        "fact_match_event": events,
        "ingestion_runs": read_table(spark, data_dir, "ingestion_runs"),
    }
    return explode_report_checks(
        stages.build_reports(OutputFolder(spark, output_dir, inputs), rules)
    )

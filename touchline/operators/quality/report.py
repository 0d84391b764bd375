"""Data quality reporting: row-level violations, pass/fail results per check and a nested single-row summary."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from touchline import schemas
from touchline.config import DEFAULT_RULES, Rules
from touchline.operators.core.relational import literal_rows, literal_keys, union_all
from touchline.operators.model.standings import STANDING_KEY
from touchline.operators.quality import checks
from touchline.schemas import BOOLEAN, LONG, STRING, make_struct

CHECKED_TABLES = {
    "event_log": schemas.EVENT_LOG,
    "dim_team": schemas.DIM_TEAM,
    "fact_match": schemas.FACT_MATCH,
    "fact_match_event": schemas.FACT_MATCH_EVENT,
    "source_contribution_report": schemas.SOURCE_CONTRIBUTION,
    "state_group_standings": schemas.GROUP_STANDINGS,
}
CHECK_NAMES = (
    *[f"required_columns_{name}" for name in CHECKED_TABLES],
    *checks.LOG_CHECKS,
    *checks.MODEL_CHECKS,
    *checks.PROVIDER_CHECKS,
    checks.RUN_CHECK,
)
REPORT_SCHEMA = make_struct(
    status=STRING,
    checks=ArrayType(
        make_struct(check_name=STRING, passed=BOOLEAN, violations=LONG, detail=STRING)
    ),
    summary=make_struct(total_checks=LONG, passed_checks=LONG, failed_checks=LONG),
    row_counts=MapType(STRING, LONG),
)

# Maximum examples in a check's detail, except for accepted-values checks. The violations table has the full list.
_MAX_EXAMPLES = 10
_ACCEPTED_VALUES_CHECKS = ("event_type_valid", "api_matches_have_canonical_status")


def find_all_violations(
    tables: Mapping[str, DataFrame],
    runs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    event_counts: DataFrame | None = None,
) -> DataFrame:
    """Run all checks and return one ``(check_name, offender, example)`` row per violation.

    ``tables`` must contain all ``CHECKED_TABLES``. ``example`` is the value shown in the report: the ``offender``, or
    the invalid status. A missing column fails its required-columns check and is treated as null so that the other
    checks still run. Pass the result of ``compute_event_counts`` as ``event_counts`` to avoid recomputing it.
    """
    log, teams, matches, match_events, standings = (
        with_declared_columns(tables, name)
        for name in (
            "event_log",
            "dim_team",
            "fact_match",
            "fact_match_event",
            "state_group_standings",
        )
    )
    violation_dfs = [
        _find_missing_columns(tables),
        checks.find_log_violations(log, match_events, teams, event_counts),
        checks.find_model_violations(matches, standings, rules).withColumn(
            "offender", concat_ws("/", "match_id", *STANDING_KEY)
        ),
        checks.find_provider_violations(matches, teams).withColumnRenamed(
            "entity_id", "offender"
        ),
        _find_normalization_failures(runs),
    ]
    is_status_check = col("check_name") == "api_matches_have_canonical_status"
    example = coalesce(
        when(is_status_check, col("status")).otherwise(col("offender")), lit("(null)")
    )
    return union_all(violation_dfs).select(
        "check_name", "offender", example.alias("example")
    )


def with_declared_columns(
    tables: Mapping[str, DataFrame], table_name: str
) -> DataFrame:
    """Return a table with any columns missing from its ``CHECKED_TABLES`` schema added as typed nulls."""
    df = tables[table_name]
    missing_fields = [
        field for field in CHECKED_TABLES[table_name] if field.name not in df.columns
    ]
    return df.select(
        "*",
        *[lit(None).cast(field.dataType).alias(field.name) for field in missing_fields],
    )


def _find_missing_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    violations = [
        {"check_name": f"required_columns_{name}", "offender": column}
        for name, schema in CHECKED_TABLES.items()
        for column in schema.names
        if column not in tables[name].columns
    ]
    return literal_rows(
        tables["event_log"].sparkSession,
        violations,
        make_struct(check_name=STRING, offender=STRING),
    )


def _find_normalization_failures(runs: DataFrame) -> DataFrame:
    latest_batch = checks.check_normalization_runs(runs).agg(
        F.max(struct("batch_id", "passed")).alias("batch")
    )
    return latest_batch.filter("batch.passed IS NOT TRUE").select(
        lit(checks.RUN_CHECK).alias("check_name"),
        coalesce("batch.batch_id", lit("no batch was recorded")).alias("offender"),
    )


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Return one ``(check_name, passed, violations, detail)`` row per check. The input is scanned several times."""
    counts = violations.groupBy("check_name").agg(count("*").alias("violations"))
    examples = violations.select("check_name", "example").distinct()
    is_accepted_values_check = col("check_name").isin(*_ACCEPTED_VALUES_CHECKS)
    row_num = row_number().over(Window.partitionBy("check_name").orderBy("example"))
    capped_examples = (
        examples.filter(~is_accepted_values_check)
        .withColumn("place", row_num)
        .filter(col("place") <= _MAX_EXAMPLES)
    )
    check_names = literal_keys(violations.sparkSession, "check_name", CHECK_NAMES)
    total = coalesce(F.sum("violations"), lit(0))
    examples_text = array_join(sort_array(collect_list("example")), ", ")
    detail = when(total == 0, "No violations").otherwise(
        format_string("%d found, starting with: %s", total, examples_text)
    )
    return (
        union_all(
            [
                check_names,
                counts,
                capped_examples,
                examples.filter(is_accepted_values_check),
            ]
        )
        .groupBy("check_name")
        .agg(
            (total == 0).alias("passed"),
            total.alias("violations"),
            detail.alias("detail"),
        )
    )


def build_nested_report(
    results: DataFrame, tables: Mapping[str, DataFrame | int]
) -> DataFrame:
    """Build one ``REPORT_SCHEMA`` row with the overall status, check results, check totals and table row counts.

    If a table's row count was collected during the write, pass it in place of the DataFrame to avoid another scan.
    """
    tables_to_count = [
        name for name in CHECKED_TABLES if isinstance(tables[name], DataFrame)
    ]
    count_dfs = [tables[name].agg(count("*").alias(name)) for name in tables_to_count]
    row_counts = [
        F.max(name) if name in tables_to_count else lit(tables[name]).cast(LONG)
        for name in CHECKED_TABLES
    ]
    nested_results = results.select(
        struct("check_name", "passed", "violations", "detail").alias("verdict")
    )
    passed = col("verdict.passed")
    failed_count = count_if(~passed)
    return union_all([nested_results, *count_dfs]).agg(
        when(failed_count == 0, "passed").otherwise("failed").alias("status"),
        sort_array(collect_list("verdict")).alias("checks"),
        struct(
            count("verdict").alias("total_checks"),
            count_if(passed).alias("passed_checks"),
            failed_count.alias("failed_checks"),
        ).alias("summary"),
        map_from_arrays(lit(list(CHECKED_TABLES)), array(*row_counts)).alias(
            "row_counts"
        ),
    )


def explode_report_checks(report: DataFrame) -> DataFrame:
    """Flatten a nested report into one row per check result."""
    return report.select(inline("checks"))

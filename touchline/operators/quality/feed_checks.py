"""Data quality checks on raw live feed records, before they are converted to events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from touchline.functions.text import has_text
from touchline.operators.core.relational import skew_aware_join, repeat_rows, union_all

REQUIRED_FIELDS = {
    "feed_teams": ("team_id", "team_name", "country_code", "confederation"),
    "feed_fixtures": ("match_id", "home_team_id", "away_team_id"),
    "feed_match_events": ("source_event_id", "match_id", "event_type"),
}
BUSINESS_KEYS = {
    "feed_teams": "team_id",
    "feed_fixtures": "match_id",
    "feed_match_events": "source_event_id",
}


def find_missing_fields(
    feeds: Mapping[str, DataFrame],
    required_fields: Mapping[str, Sequence[str]] = REQUIRED_FIELDS,
) -> DataFrame:
    """Return one row for each null or empty required field in each record."""

    def check_table(table_name: str) -> DataFrame:
        missing_fields = array(
            *[when(~has_text(name), name) for name in required_fields[table_name]]
        )
        return feeds[table_name].select(
            lit(table_name).alias("table_name"),
            "record_no",
            explode(missing_fields).alias("field_name"),
        )

    return union_all(map(check_table, feeds)).filter("field_name IS NOT NULL")


def find_duplicate_keys(
    feeds: Mapping[str, DataFrame], business_keys: Mapping[str, str] = BUSINESS_KEYS
) -> DataFrame:
    """Return every record with a duplicate business key, except one with the key's lowest ``record_no``.

    Null keys compare equal. Uses counts rather than per-key row numbers, so null keys are not all sent to one task.
    """
    records = union_all(
        feed.select(
            lit(name).alias("table_name"),
            col(business_keys[name]).alias("key_value"),
            "record_no",
        )
        for name, feed in feeds.items()
    )
    key_cols = ["table_name", "key_value"]
    duplicate_keys = (
        records.groupBy(*key_cols)
        .agg(F.min("record_no").alias("first_record_no"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    record_counts = skew_aware_join(
        records.groupBy(*key_cols, "record_no").count(),
        duplicate_keys,
        key_cols,
        "inner",
        nulls_match=True,
    )
    duplicate_count = col("count") - (col("record_no") == col("first_record_no")).cast(
        "int"
    )
    return repeat_rows(record_counts, duplicate_count).select(
        *key_cols, "record_no", "first_record_no"
    )

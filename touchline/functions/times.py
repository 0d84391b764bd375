"""Strict parsing of date and timestamp strings. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    regexp_extract,
    struct,
    substring,
    to_csv,
    unix_seconds,
)

from touchline.functions.text import ColumnOrName

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_WITH_ZONE_PATTERN = r"\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})"
_SECONDS_PER_DAY = 86_400


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format. Return null if it is not a valid calendar date."""
    return regexp_extract(text, rf"^{_DATE_PATTERN}\z", 0).try_cast("date")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or an offset such as ``+02:00``. Return null if invalid."""
    return regexp_extract(
        text, rf"^{_DATE_PATTERN}T{_TIME_WITH_ZONE_PATTERN}\z", 0
    ).try_cast("timestamp_ltz")


def first_year(*texts: ColumnOrName) -> Column:
    """Extract the first four-digit year starting with 19 or 20 from the first column that contains one."""
    return coalesce(
        *[regexp_extract(text, r"(19|20)\d{2}", 0).try_cast("int") for text in texts]
    )


def format_utc(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC.

    Uses ``to_csv`` because it accepts an explicit time zone, while ``date_format`` always uses the session time zone.
    """
    return to_csv(struct(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"})


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    epoch_days = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return substring(date_from_unix_date(epoch_days).cast("string"), 1, 7)

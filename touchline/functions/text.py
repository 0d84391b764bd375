"""Helpers for cleaning and normalizing string columns."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    try_element_at,
    upper,
    when,
)

ColumnOrName = Column | str

# Every character with the Unicode White_Space property. Spark's built-in trim removes plain spaces only.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(*values: str) -> str:
    """Format strings as comma-separated SQL literals. Braces are escaped to prevent Spark variable substitution."""
    return ", ".join(
        "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'" for value in values
    )


def null_text() -> Column:
    """Return a null literal of type string."""
    return expr("CAST(NULL AS STRING)")


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Return whether the string is neither null nor empty. The result is never null."""
    return empty_to_null(text).isNotNull()


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a code for comparison."""
    return upper(strip(text))


def tidy_id(text: ColumnOrName) -> Column:
    """Trim an id or timestamp. Empty strings and ``nan`` (case-insensitive) become null."""
    return _strip_or_null(text, "", "nan")


def clean_text(text: ColumnOrName) -> Column:
    """Trim a provider value. Empty strings and ``none``, ``nan`` or ``null`` (case-insensitive) become null."""
    return _strip_or_null(text, "", "none", "nan", "null")


def _strip_or_null(text: ColumnOrName, *null_values: str) -> Column:
    stripped = strip(text)
    return when(~lower(stripped).isin(*null_values), stripped)


def translate_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up each value in a small static mapping. Return null for unmapped values."""
    entries = ", ".join(quoted(*entry) for entry in mapping.items())
    return try_element_at(expr(f"map({entries})"), text)


def comparable(text: ColumnOrName) -> Column:
    """Trim a string and normalize whole numbers to integer form, so that ``' 2024.0 '`` equals ``'2024'``.

    Numbers are normalized with string operations: a cast to double would lose precision on long ids and parse the
    bracket slot ``1D`` as a number. Blank strings become null.
    """
    stripped = strip(text)
    is_zero = stripped.rlike(r"^[+-]?(0+(\.0*)?|\.0+)\z")
    normalized = regexp_replace(
        stripped, r"^(?:\+|(-))?0*([1-9]\d*)(?:\.0*)?\z", "$1$2"
    )
    # Fast path: for most ids and labels, the first and last characters rule out padding and numbers without a regex.
    raw_text = (col(text) if isinstance(text, str) else text).cast("string")
    is_normalized = raw_text.between(":", "~") & substring(raw_text, -1, 1).between(
        "!", "~"
    )
    return (
        when(is_normalized, raw_text)
        .when(is_zero, "0")
        .otherwise(empty_to_null(normalized))
    )

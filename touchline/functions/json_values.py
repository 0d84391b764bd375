"""Strict JSON parsing and lenient extraction of the parsed values."""

from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    inline,
    lit,
    map_entries,
    map_values,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, MapType

from touchline.functions.text import WHITE_SPACE, ColumnOrName
from touchline.schemas import STRING, make_struct

JSON_OBJECT_TYPE = MapType(STRING, STRING)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
_SENTINEL_KEY = uuid4().hex[:12]
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'


def with_parsed_json(
    df: DataFrame, json_col: ColumnOrName, value_type: DataType
) -> DataFrame:
    """Parse ``json_col`` into ``json``, and flag in ``is_json`` whether it held exactly one ``value_type`` value.

    Spark's parsers stop after the first value and ignore trailing content, so the input is wrapped as the first of
    two members of an object. Input that adds a member or closes the object changes the list of keys, and cannot forge
    it, because the sentinel key is randomly generated at job start. Parsing runs inside a generator expression
    because the optimizer would otherwise repeat it in every downstream filter.
    """
    key = _SENTINEL_KEY
    wrapped = concat(
        lit(f'{{"_members":{{"{key}":'), json_col, lit(f',"{key}":null}}}}')
    )
    parsed = from_json(
        wrapped,
        make_struct(_members=MapType(STRING, value_type), _malformed=STRING),
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (
        f"(_malformed IS NULL AND map_keys(_members) = array('{key}', '{key}')) IS TRUE"
    )
    return (
        df.select("*", inline(array(parsed)))
        .selectExpr(
            "*",
            f"{is_valid} AS is_json",
            f"CASE WHEN {is_valid} THEN _members['{key}'] END AS json",
        )
        .drop("_members", "_malformed")
    )


def explode_json_members(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each valid JSON object into one row per top-level ``key``, with ``value_type`` and ``value``.

    The type is string, number, boolean, null, array or object. String values are unquoted; other values are JSON.
    For duplicate keys, the last value is kept.
    """
    parsed_df = with_parsed_json(
        df, _prefix_string_literals(json_col), JSON_OBJECT_TYPE
    )
    members_df = parsed_df.select(
        *df.columns,
        inline(_deduplicate_keys(map_entries("json"))).alias("key", "marked"),
    )
    value_type = """CASE left(coalesce(marked, 'n'), 1)
        WHEN 's' THEN 'string' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE 'number' END AS value_type"""
    value = "IF(value_type = 'string', substr(marked, 2), marked) AS value"
    return (
        members_df.selectExpr("*", value_type, value)
        .withColumn("key", expr("substr(key, 2)"))
        .drop("marked")
    )


def merge_json_objects(
    base: Column, updates: Column, ignoring: Sequence[str]
) -> Column:
    """Merge two valid JSON objects into one with sorted keys.

    Non-null values in ``updates`` override ``base``. Updates to the keys in ``ignoring`` are skipped.
    """
    allowed_updates = F.filter(
        _members_as_json(updates), lambda member: ~member["key"].isin(*ignoring)
    )
    non_null_updates = F.filter(
        allowed_updates, lambda member: member["value"] != "null"
    )
    members = sort_array(
        _deduplicate_keys(
            concat(allowed_updates, _members_as_json(base), non_null_updates)
        )
    )
    serialized = transform(
        members,
        lambda member: concat(
            _to_string_literal(member["key"]), lit(":"), member["value"]
        ),
    )
    return concat(lit("{"), array_join(serialized, ","), lit("}"))


def _prefix_string_literals(json_col: ColumnOrName) -> Column:
    """Prefix every string literal with ``s``, so that ``"2"`` differs from ``2`` when both are parsed as strings."""
    return regexp_replace(json_col, _STRING_LITERAL, '"s$1')


def _members_as_json(json_col: Column) -> Column:
    def to_member(entry: Column, prefixed: Column) -> Column:
        value = when(
            prefixed.startswith("s"), _to_string_literal(entry["value"])
        ).otherwise(entry["value"])
        return struct(
            entry["key"].alias("key"), coalesce(value, lit("null")).alias("value")
        )

    prefixed_values = map_values(
        from_json(_prefix_string_literals(json_col), JSON_OBJECT_TYPE)
    )
    return zip_with(
        map_entries(from_json(json_col, JSON_OBJECT_TYPE)), prefixed_values, to_member
    )


def _to_string_literal(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def _deduplicate_keys(entries: Column) -> Column:
    def keep_last_per_key(all_entries: Column) -> Column:
        keys = all_entries["key"]
        reverse_positions = transform(
            keys, lambda key: array_position(reverse(keys), key)
        )
        is_last = transform(
            reverse_positions,
            lambda reverse_pos, index: reverse_pos + index == size(keys),
        )
        deduplicated = array_compact(
            zip_with(is_last, all_entries, lambda keep, entry: when(keep, entry))
        )
        return when(size(array_distinct(keys)) == size(keys), all_entries).otherwise(
            deduplicated
        )

    return transform(array(entries), keep_last_per_key)[0]


def to_payload(columns: Iterable[str]) -> Column:
    """Serialize the named columns as a JSON object with sorted keys and explicit nulls."""
    return to_json(struct(*sorted(columns)), {"ignoreNullFields": "false"})


def is_object(value: ColumnOrName) -> Column:
    """Return whether a variant holds a JSON object."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def get_array_elements(value: ColumnOrName, path: Column | str) -> Column:
    """Extract the array at ``path`` in a variant as ``array<variant>``, or null if there is no array."""
    return try_variant_get(value, path, "array<variant>")


def get_variant_values(column: str, paths: Iterable[str]) -> Column:
    """Return an array of the values at the given paths in a variant."""
    return array(*[expr(f"try_variant_get({column}, '{path}')") for path in paths])


def as_text(value: Column) -> Column:
    """Cast a string or integer variant to string. Return null for any other type."""
    return when(schema_of_variant(value).isin("STRING", "BIGINT"), value.cast("string"))


def get_variant_text(column: str, path: str) -> Column:
    """Extract the value at ``path`` in a variant and convert it with ``as_text``."""
    return as_text(try_variant_get(column, path, "variant"))


def get_variant_integer(column: str, path: str) -> Column:
    """Extract the integer at ``path`` in a variant. Numbers are truncated; strings must be valid integers."""
    node = f"try_variant_get({column}, '{path}')"
    return expr(f"""CASE schema_of_variant({node})
                WHEN 'STRING' THEN try_cast(btrim(CAST({node} AS STRING), '{WHITE_SPACE}') AS INT)
                WHEN 'BOOLEAN' THEN NULL
                ELSE try_cast({node} AS INT)
            END""")

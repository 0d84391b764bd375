"""Payload parsing and the precedence order used to resolve conflicting events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType, VariantType

from touchline.config import Rules
from touchline.functions.json_values import with_parsed_json
from touchline.functions.text import ColumnOrName, quoted
from touchline.schemas import BOOLEAN, INT, STRING, make_struct

# The type name that schema_of_variant returns for valid JSON values of each column type.
_VARIANT_TYPE_NAMES = {INT: "BIGINT", BOOLEAN: "BOOLEAN"}


def decode(
    events: DataFrame, schema: StructType, *log_columns: ColumnOrName
) -> DataFrame:
    """Select ``log_columns``, the payload fields in ``schema``, and a ``readable`` flag.

    ``readable`` is true if the payload is a complete JSON object. A missing key or type mismatch nulls only that
    field. To distinguish a mismatch from a malformed payload, non-string fields are parsed as variants, then checked.
    """
    permissive_schema = make_struct(
        **{
            field.name: STRING if field.dataType == STRING else VariantType()
            for field in schema
        }
    )
    parsed = with_parsed_json(events, "payload_json", permissive_schema)
    return parsed.select(
        *log_columns,
        *map(_extract_typed_field, schema),
        col("json").isNotNull().alias("readable"),
    )


def decode_valid_payloads(
    events: DataFrame, schema: StructType, *log_columns: ColumnOrName
) -> DataFrame:
    """Like ``decode``, but drop events whose payload is not a complete JSON object."""
    return decode(events, schema, *log_columns).filter("readable").drop("readable")


def with_readable_flag(events: DataFrame) -> DataFrame:
    """Add the ``readable`` flag without extracting any payload fields."""
    return decode(events, make_struct(), *events.columns)


def _extract_typed_field(field: StructField) -> ColumnOrName:
    field_path = f"json.{field.name}"
    if field.dataType == STRING:
        return field_path
    type_matches = (
        f"schema_of_variant({field_path}) = '{_VARIANT_TYPE_NAMES[field.dataType]}'"
    )
    return expr(
        f"CASE WHEN {type_matches} THEN try_cast({field_path} AS {field.dataType.simpleString()}) END AS {field.name}"
    )


def source_priority_expr(rules: Rules) -> str:
    """Return a SQL expression for the priority rank of a row's source. Unlisted sources tie for last."""
    sources_array = f"CAST(array({quoted(*rules.source_priority)}) AS ARRAY<STRING>)"
    return f"coalesce(nullif(array_position({sources_array}, source_name), 0), {len(rules.source_priority) + 1})"


def precedence_sort_key(rules: Rules, preference: str = "0") -> Column:
    """Return a sort key for log rows, aliased ``precedence``, where the smallest value takes precedence.

    Orders by source priority, then the SQL expression ``preference``, then source, type and entity, then newest
    first. The payload is the final tiebreaker, so results are deterministic regardless of row order.
    """
    return expr(
        f"""struct({source_priority_expr(rules)} AS priority, {preference} AS preference, source_name, event_type, entity_id,
                   -unix_micros(ingestion_timestamp) AS age, payload_json) AS precedence"""
    )

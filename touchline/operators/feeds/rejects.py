"""Validate documents and their list elements, and assign a rejection reason to those that cannot be normalized."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, to_json, when

from touchline.functions.football import in_match_event_type
from touchline.functions.json_values import (
    get_array_elements,
    is_object,
    get_variant_text,
)
from touchline.functions.text import clean_text
from touchline.operators.feeds import api_football, football_data
from touchline.operators.feeds.documents import (
    is_kind,
    list_path,
    parse_bodies,
    with_text_columns,
)
from touchline.vocabulary import API_FOOTBALL, FOOTBALL_DATA, PROVIDERS

_ID_PATHS = {API_FOOTBALL: api_football.ID_PATHS, FOOTBALL_DATA: football_data.ID_PATHS}


def inspect_documents(documents: DataFrame) -> DataFrame:
    """Validate documents in a single pass, returning one row per list element.

    A document without a list yields one row with ``item_no`` 0. ``reason`` is null for valid rows. For rejected rows,
    ``raw_text`` holds the element's JSON or the full document body.
    """
    has_list = col("items").isNotNull()
    items = (
        parse_bodies(documents.filter(list_path().isNotNull()))
        .withColumn("items", get_array_elements("json", list_path()))
        .withColumns({"has_list": has_list, "body": when(~has_list, col("body"))})
        .select("*", posexplode_outer("items").alias("position", "item"))
        .filter("position IS NOT NULL OR NOT has_list")
    )
    raw_id = coalesce(
        *[
            when(is_kind(provider, kind), get_variant_text("item", path))
            for provider, paths in _ID_PATHS.items()
            for kind, path in paths.items()
        ]
    )
    requires_id = col("source_name").isin(*PROVIDERS) & (col("doc_kind") != "standings")
    reason = (
        when(~col("is_json"), "unparseable")
        .when(~col("has_list"), "wrong_shape")
        .when(~is_object("item"), "not_object")
        .when(
            is_kind(API_FOOTBALL, "events")
            & in_match_event_type("type", "detail").isNull(),
            "unmapped_type",
        )
        .when(requires_id & clean_text("bare_id").isNull(), "missing_id")
    )
    raw_text = coalesce("body", to_json("item"), lit("null"))
    return (
        with_text_columns(
            items.withColumn("bare_id", raw_id), api_football.EVENT_TYPE_PATHS
        )
        .withColumns(
            {"item_no": coalesce(col("position") + 1, lit(0)), "reason": reason}
        )
        .withColumn("raw_text", when(col("reason").isNotNull(), raw_text))
        .select(
            "doc_id",
            "item_no",
            "source_name",
            "doc_kind",
            "reason",
            "file_path",
            "raw_text",
        )
    )


def provider_rejects(validation_results: DataFrame) -> DataFrame:
    """Filter the output of ``inspect_documents`` to the providers' rejected documents and elements."""
    return validation_results.filter(
        col("source_name").isin(*PROVIDERS) & col("reason").isNotNull()
    )

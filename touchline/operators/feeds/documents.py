"""Explode landed JSON documents into one row per list element.

Documents are parsed as variants, so a malformed element or node does not affect the others. With a typed schema, one
mismatch would lose the whole list.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import VariantType

from touchline.functions.json_values import (
    as_text,
    get_array_elements,
    get_variant_integer,
    get_variant_text,
    get_variant_values,
    with_parsed_json,
)
from touchline.functions.text import clean_text, translate_values, quoted
from touchline.vocabulary import API_FOOTBALL, FOOTBALL_DATA, SCHEDULE

ITEM_KEY = ("doc_id", "item_no")
DOCUMENT_COLUMNS = (
    "doc_id",
    "source_name",
    "dataset",
    "doc_kind",
    "file_path",
    "fetched_at",
)

# JSON path of the record list, by source and document kind.
LIST_PATHS = {
    API_FOOTBALL: {
        "fixtures": "$.response",
        "teams": "$.response",
        "standings": "$.response",
        "events": "$.response",
    },
    FOOTBALL_DATA: {
        "matches": "$.matches",
        "teams": "$.teams",
        "standings": "$.standings",
    },
    SCHEDULE: {"teams": "$", "matches": "$.matches"},
}


def is_kind(source_name: str, doc_kind: str) -> Column:
    """Return a predicate that matches rows with the given source and document kind."""
    return expr(
        f"source_name = {quoted(source_name)} AND doc_kind = {quoted(doc_kind)}"
    )


def list_path() -> Column:
    """Return the JSON path of a document's record list, or null for unsupported document kinds."""
    paths = {
        f"{source}/{kind}": path
        for source, paths_by_kind in LIST_PATHS.items()
        for kind, path in paths_by_kind.items()
    }
    return translate_values(concat_ws("/", "source_name", "doc_kind"), paths)


def parse_bodies(documents_df: DataFrame) -> DataFrame:
    """Parse ``body`` into the variant column ``json`` and add ``is_json``, unless the documents are already parsed."""
    return (
        documents_df
        if "json" in documents_df.columns
        else with_parsed_json(documents_df, "body", VariantType())
    )


def prepare_documents(documents_df: DataFrame) -> DataFrame:
    """Pre-parse documents so they can be stored and reused by several jobs. All normalizers also accept this format.

    The raw body is retained, for quarantine, only if it has no record list. It is always null for unsupported kinds.
    """
    parsed_df = parse_bodies(
        documents_df.withColumn("body", when(list_path().isNotNull(), col("body")))
    )
    return parsed_df.withColumn(
        "body", when(get_array_elements("json", list_path()).isNull(), col("body"))
    )


def explode_list_items(
    documents_df: DataFrame, source_name: str, doc_kind: str, **header_paths: str
) -> DataFrame:
    """Explode documents of one kind into one row per list element, with a variant ``item`` and 1-based ``item_no``.

    ``header_paths`` maps column names to document-level JSON paths. Each string value is extracted once per document
    and repeated on all of its elements.
    """
    arrays_df = parse_bodies(
        documents_df.filter(is_kind(source_name, doc_kind))
    ).select(
        *DOCUMENT_COLUMNS,
        *[
            get_variant_text("json", path).alias(name)
            for name, path in header_paths.items()
        ],
        get_array_elements("json", LIST_PATHS[source_name][doc_kind]).alias("items"),
    )
    items_df = arrays_df.select("*", posexplode("items").alias("item_no", "item")).drop(
        "items"
    )
    return items_df.withColumn("item_no", col("item_no") + 1)


def with_text_columns(items_df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add a cleaned string column for each named JSON path in ``item``.

    The ``explode`` blocks predicate pushdown, which would extract and clean a path again for every use of its column
    in a downstream filter.
    """
    cleaned_values = transform(
        transform(get_variant_values("item", paths.values()), as_text), clean_text
    )
    select_exprs = [f"_texts[{index}] AS {name}" for index, name in enumerate(paths)]
    return items_df.withColumn("_texts", explode(array(cleaned_values))).selectExpr(
        *items_df.columns, *select_exprs
    )


def with_integer_columns(items_df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add an integer column for each named JSON path in ``item``."""
    return items_df.withColumns(
        {name: get_variant_integer("item", path) for name, path in paths.items()}
    )

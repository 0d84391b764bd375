"""Column expressions that derive file metadata from a landing zone ``file_path``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    regexp_extract,
    substring_index,
    when,
)

from touchline.config import SOURCE_FILE_NAMES, SourceLayout
from touchline.functions.text import translate_values


def top_folder() -> Column:
    """Return the top-level folder, or null if the path has no slash."""
    return when(col("file_path").contains("/"), substring_index("file_path", "/", 1))


def file_format() -> Column:
    """Return ``csv`` or ``json`` based on the case-insensitive extension, or an empty string for other files."""
    return lower(regexp_extract("file_path", r"(?i)\.(csv|json)\z", 1))


def infer_source_name(sources: SourceLayout) -> Column:
    """Map the file's top-level folder to its source name, falling back to the folder name."""
    source_by_folder = {sources.folder(source): source for source in SOURCE_FILE_NAMES}
    return coalesce(translate_values(top_folder(), source_by_folder), top_folder())


def infer_document_kind(sources: SourceLayout) -> Column:
    """Infer the document kind from the source folder and file name. Return null if no pattern matches."""

    def matches_path(source: str, kind: str) -> Column:
        pattern = "|".join(
            "[^/]*".join(map(re.escape, name.split("*")))
            for name in sources.names(source, kind)
        )
        return (top_folder() == sources.folder(source)) & col("file_path").rlike(
            rf"(?iu)/({pattern})\z"
        )

    source_kinds = [
        (source, kind) for source, kinds in SOURCE_FILE_NAMES.items() for kind in kinds
    ]
    return coalesce(
        *[when(matches_path(source, kind), kind) for source, kind in source_kinds]
    )

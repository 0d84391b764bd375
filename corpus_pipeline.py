"""Turn raw documents into packed training sequences: filter, deduplicate, scrub and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its result is written as
Parquet and read back by the next stage, so losing an executor only requires recomputing the current stage.

Every stage processes texts without truncation and returns an empty DataFrame for empty input. All stages but the last
preserve the input columns, including any extra ones.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from touchline.llm.bpe import load_vocabulary
from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from touchline.llm.quality import drop_low_quality
from touchline.llm.queries import read_table
from touchline.llm.secret_scan import (
    default_samples,
    fit_randomness_model,
    redact_secrets,
)
from touchline.llm.substring_dedup import drop_repeated_passages
from touchline.session import build_session
from touchline.sources.scratch import new_output_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop stubs, spam and texts whose perplexity is outside the accepted range for their language.

    Null and empty texts are dropped. A null ``lang`` gets its own range. Duplicate rows and rows with a null id are
    filtered on their text like any other row.
    """
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity of 0.8 or more on five-word shingles).

    The document with the smallest id is kept, with one row per id. Null and empty texts never match other documents,
    and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents left empty.

    Null and empty texts and rows with a null id pass through unchanged. Rows that share an id are not deduplicated
    against each other.
    """
    return drop_repeated_passages(docs)


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random tokens with a placeholder. Keeps all rows; null and empty texts are unchanged."""
    return redact_secrets(docs, fit_randomness_model(default_samples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece, with a checksum and its position in a 2048-token sequence.

    A null or empty text yields only the end-of-text token. Duplicate rows and null ids are packed like any other row.
    """
    return assign_pieces_to_sequences(
        tokenize_and_split(docs, load_vocabulary()).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("secret_scans", scrub_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the final stage.

    Each stage writes a new directory under ``output_dir``, which defaults to a new path under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_output_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="the folder in which each stage writes its result"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)

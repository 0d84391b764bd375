"""Queries that run each operator with production settings on Parquet tables. All take ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from touchline.llm import (
    bpe,
    html_extraction,
    language_id,
    packing,
    secret_scan,
    toxicity,
)
from touchline.llm.embedding_dedup import find_embedding_groups
from touchline.llm.exact_dedup import find_duplicate_groups
from touchline.llm.jaccard_join import find_jaccard_groups
from touchline.llm.quality import assess_quality
from touchline.llm.substring_dedup import find_repeated_passages


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. The labels of 20% of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""
    docs = read_table(spark, data_dir, "documents")
    findings_df = secret_scan.find_secrets(
        docs, secret_scan.fit_randomness_model(secret_scan.default_samples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(tokenizer_file)
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        "ids",
    )
    return (
        bpe.decode(encoded_df, vocabulary)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_embedding_groups(
        read_table(spark, data_dir, "embeddings"), similarity=0.98
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. 25% of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = language_id.fit_language_model(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop("content_hash")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_jaccard_groups(
        read_table(spark, data_dir, "documents"), width=3, similarity=0.9
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate text from an earlier document."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each document's pieces to positions in 2048-token sequences, replacing token ids with a checksum."""
    pieces_df = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), bpe.load_vocabulary(tokenizer_file)
    )
    return packing.assign_pieces_to_sequences(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights trained on pages whose markup identifies the main content."""
    pages = read_table(spark, data_dir, "pages")
    weights = html_extraction.fit_content_weights(
        html_extraction.label_by_markup(pages)
    )
    return html_extraction.extract_main_text(pages, weights)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its exact-duplicate group, in which the document with the largest id is retained."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")

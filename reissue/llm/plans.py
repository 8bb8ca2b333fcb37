"""Pipelines that run each operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reissue.llm import (
    backoff,
    block_search,
    bpe,
    lsh_forest,
    packing,
    quality_rules,
    substring_dedup,
)
from reissue.llm.language_id import identify_languages, train_language_model
from reissue.llm.quality_model import QualityModel, score_quality, train_quality_model
from reissue.llm.vocabulary import Vocabulary, get_tokenizer_path
from reissue.session import configure
from reissue.sources.files import escape_glob

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}

# Metadata features for the quality model: the order of magnitude of the document's declared size.
QUALITY_METADATA = ("floor(log10(n_chars))",)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. The table should have at least the columns listed in ``SCHEMAS``."""
    return configure(spark).read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence and offset."""
    return pack_with_checksums(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and its results under the base and standard policies."""
    rule_metrics = quality_rules.build_ledger(read_table(spark, data_dir, "documents"))
    results = quality_rules.apply_policy(rule_metrics).withColumn(
        "base_failed", ~quality_rules.BASE_POLICY.keeps()
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_columns, *results.drop(*leading_columns).columns)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's leave-one-out trigram score, using counts from all other documents."""
    return backoff.score_leave_one_out(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is excluded from training and flagged as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    vocabulary = Vocabulary.from_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for each embedding whose ID is divisible by 50, excluding itself."""
    vectors = block_search.quantise(read_table(spark, data_dir, "embeddings"))
    return block_search.search(
        vectors.filter("vec_id % 50 = 0"),
        block_search.build_index(vectors),
        5,
        skip_own_id=True,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return lsh_forest.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One of three folds is flagged as ``held_out`` and its labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    scored = score_quality(
        docs,
        train_quality_from_labels(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages of at least 50 words that duplicate text in an earlier document."""
    return substring_dedup.remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def train_quality_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return train_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label")), QUALITY_METADATA
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token IDs with the checksum ``ids_crc32``."""
    pieces = packing.tokenize_and_split(
        docs, Vocabulary.from_json(get_tokenizer_path("byte_bpe_50k.json"))
    )
    return packing.pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(fold))

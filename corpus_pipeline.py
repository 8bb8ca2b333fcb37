"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reissue.llm.language_id import filter_by_language_score, train_language_model
from reissue.llm.lsh_forest import drop_near_duplicates
from reissue.llm.plans import train_quality_from_labels, pack_with_checksums, read_table
from reissue.llm.quality_model import filter_by_quality_score
from reissue.llm.substring_dedup import deduplicate_substrings
from reissue.session import configure, scratch_folder
from reissue.sources.files import escape_glob


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and keep documents that score at least 0.5.

    All documents are kept if there are no labels. Null text is scored as an empty string, and duplicate rows are
    either all kept or all dropped.
    """
    return filter_by_quality_score(
        docs, train_quality_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is identified as one of the languages in the input's ``lang`` column.

    A document's own ``lang`` may be null. Documents whose text is null or has no letters are dropped, and the result
    is empty if no document has a language label. Duplicate rows are either all kept or all dropped.
    """
    configure(spark)
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ``doc_id`` per group.

    Documents with no words are always kept.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, drop documents that lose every word, and recompute ``n_chars``."""
    configure(spark)
    return deduplicate_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. Null text is treated as an empty string."""
    configure(spark)
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each output is written to the shared scratch folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{scratch_dir}/{name}"))
    return docs

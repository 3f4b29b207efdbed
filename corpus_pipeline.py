"""Corpus pipeline: quality-filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the previous stage's output and the directory containing its other input tables.
Every stage except the last preserves the ``documents`` schema, including extra columns of any
name. Texts are never truncated, nulls outside ``doc_id`` and ``text`` have no effect, and empty
input produces empty output. Only deduplication considers duplicate rows; the other stages process
each row independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from farflung.llm.bpe import sanitize_utf8, encode_and_decode
from farflung.llm.decontamination import Benchmark, drop_contaminated
from farflung.llm.minhash import MinHash
from farflung.llm.near_duplicates import drop_near_duplicates
from farflung.llm.queries import fit_quality_model
from farflung.llm.vocabulary import read_ranks
from farflung.sources.sinks import write_table
from farflung.sources.tables import read_table
from farflung.workspace import new_job_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled corpus and drop documents scoring below 0.5.

    Null text is scored as an empty string. If there are no trusted labels, all documents are kept.
    """
    return fit_quality_model(spark, sf_dir).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap of five-word shingles).

    Duplicate rows are reduced to one. Documents with no words or a null id are kept.
    """
    return drop_near_duplicates(docs, MinHash(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark 13-grams.

    All other documents pass through unchanged, including those with null or empty text.
    """
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (none for null text), token count and round-trip check."""
    return encode_and_decode(docs, read_ranks()).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_utf8("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_job_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs

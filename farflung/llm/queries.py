"""Predefined jobs, each applying one operator to a full table with standard settings.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    regexp_extract,
    sha2,
    size,
    substring_index,
    when,
)

from farflung.llm.bpe import encode_and_decode
from farflung.llm.chat import format_chats
from farflung.llm.decontamination import Benchmark, find_contamination
from farflung.llm.html_text import extract_main_text
from farflung.llm.licences import scan_licences
from farflung.llm.minhash import MinHash
from farflung.llm.near_duplicates import find_near_duplicates
from farflung.llm.neighbours import nearest_neighbours
from farflung.llm.packing import pack_documents, write_packed_sequences
from farflung.llm.quality import QualityModel
from farflung.llm.vocabulary import read_ranks
from farflung.llm.warc import PAGE_URN, read_archives, write_archives
from farflung.sources.tables import Tables, read_table
from farflung.workspace import new_job_path


def chat_transcripts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Render logged conversations as ChatML, dropping any that are a prefix of a longer one."""
    return format_chats(read_table(spark, tables, "conversations"))


def packed_sequences(
    spark: SparkSession,
    tables: Tables,
    *,
    folder: str | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, write them to ``folder`` and return them."""
    packed_df = pack_documents(
        read_table(spark, tables, "documents"), read_ranks(rank_file)
    )
    return write_packed_sequences(packed_df, folder or new_job_path(spark, "packs"))


def page_texts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, tables, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_round_trip(
    spark: SparkSession, tables: Tables, *, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests to compare with another tokenizer's."""
    round_trip_df = encode_and_decode(
        read_table(spark, tables, "documents"), read_ranks(rank_file)
    )
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group documents with word bigram Jaccard similarity >= 0.8; flag the first of each as kept."""
    groups = find_near_duplicates(
        read_table(spark, tables, "documents"), MinHash(width=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score every document's quality and flag the third whose labels were held out of training."""
    scored_df = fit_quality_model(spark, tables).classify(
        read_table(spark, tables, "documents"), key="doc_id"
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    benchmark = Benchmark(read_table(spark, tables, "benchmark"))
    return find_contamination(read_table(spark, tables, "documents"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licences(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the licences detected in each document and the ids of the matching sentences."""
    scanned_df = scan_licences(read_table(spark, tables, "documents"))
    return scanned_df.select("doc_id", "licences", "licence_category", "sentence_ids")


def archive_round_trip(
    spark: SparkSession, tables: Tables, *, folder: str | None = None
) -> DataFrame:
    """Write all pages to ``folder`` as WARC, duplicates as revisits, and read the records back."""
    folder = folder or new_job_path(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), folder)
    headers = col("headers")

    def extract_page_id(field: str) -> Column:
        return regexp_extract(headers[field], f"<{PAGE_URN}(.*)>", 1).try_cast("long")

    # A revisit record has no payload, but its HTTP header still reports the size.
    content_length = regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    n_bytes = when(headers["warc-type"] == "revisit", content_length).otherwise(
        length("payload")
    )
    return read_archives(spark, folder).select(
        extract_page_id("warc-record-id").alias("page_id"),
        n_bytes.alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        extract_page_id("warc-refers-to").alias("refers_to"),
    )


def embedding_neighbours(
    spark: SparkSession, tables: Tables, *, every: int = 20
) -> DataFrame:
    """Find the 20 nearest neighbours in the full table for each id divisible by ``every``."""
    embeddings = read_table(spark, tables, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % every == 0), embeddings, k=20
    )


def fit_quality_model(spark: SparkSession, tables: Tables) -> QualityModel:
    """Fit the quality model, using documents that are labelled 1 and not held out as positives."""
    trusted_keys = read_table(spark, tables, "labels").filter(
        (col("quality") == 1) & ~_is_held_out()
    )
    return QualityModel.fit_by_keys(
        read_table(spark, tables, "documents"), trusted_keys
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1

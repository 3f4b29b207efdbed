"""Detect benchmark contamination in training data and remove the affected spans or documents.

Benchmark n-grams are broadcast as a hash set, so the corpus is scanned without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    greatest,
    inline_outer,
    length,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from farflung.functions.columns import quoted
from farflung.llm.joins import join_summary
from farflung.llm.ngram_index import FINDINGS, SPAN, NgramIndex
from farflung.llm.texts import Arrays, map_texts, null_to_empty, text_digest
from farflung.operators.counting import count_rows
from farflung.workspace import materialize

# Bytes of benchmark text per broadcast; the resulting index is about four times as large.
MAX_SLICE_BYTES = 16 << 20


@dataclass(frozen=True)
class Benchmark:
    """Benchmark ``items`` (``item_id``, ``text``) and their n-gram overlap settings.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is ``width`` consecutive words of an item, or all the words of a shorter, non-empty item. Each
    word in a matching n-gram is a hit. A document with hits is contaminated if they make up at
    least ``min_share`` of its words. Items with a null id produce hits but are not reported, and
    duplicate item ids are reported once.
    """

    items: DataFrame
    width: int = 13
    min_share: float = 0.05


def find_contamination(
    docs: DataFrame, benchmark: Benchmark, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` to every row.

    ``spans`` are the maximal runs of matched words, as half-open word and UTF-8 byte ranges.
    ``item_ids`` are sorted strings. A null text has no words. Rows are evaluated independently, so
    keys may be null or duplicated. Output columns replace input columns of the same name. Empty
    input returns no rows, and an empty benchmark matches nothing.
    """
    scanned = _scan_for_overlap(docs, benchmark, text)
    result_cols = ["n_words", "n_hit", "spans", "item_ids", "contaminated"]
    input_cols = [
        f"row.{quoted(name)}"
        for name in docs.columns
        if name.lower() not in result_cols
    ]
    return scanned.select(*input_cols, *result_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text: str = "text"
) -> DataFrame:
    """Drop rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    return (
        _scan_for_overlap(docs, benchmark, text)
        .filter("NOT contaminated")
        .select("row.*")
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: Benchmark, text: str = "text"
) -> DataFrame:
    """Remove every matched span from the text column, keeping all rows. Null texts stay null."""
    data = col("row")[text].cast("binary")
    starts = array_prepend(col("spans.end_byte"), 0)
    ends = array_append(col("spans.start_byte"), length(data).cast("long"))
    unmatched = zip_with(
        starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    cleaned = when(data.isNotNull(), array_join(unmatched, ""))
    row = col("row").withField(quoted(text), cleaned)
    return (
        _scan_for_overlap(docs, benchmark, text)
        .select(row.alias("row"))
        .select("row.*")
    )


def _scan_for_overlap(docs: DataFrame, benchmark: Benchmark, text: str) -> DataFrame:
    """Return overlap results, with the input nested in a ``row`` struct to avoid name collisions.

    A benchmark too large for one broadcast is hash-partitioned into slices. The corpus is scanned
    once per slice, and hits from all but the last slice are materialized and joined back.
    """
    rows = docs.select(struct("*").alias("row"), null_to_empty(text).alias("text"))
    items = benchmark.items.select(
        col("item_id").cast("string"), null_to_empty("text").alias("text")
    )
    items = items.filter("text != ''").distinct()
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws("", "item_id", "text")))).first()[0] or 1
    )
    n_slices = math.ceil(n_bytes / MAX_SLICE_BYTES)
    slice_id = pmod(xxhash64("item_id", "text"), lit(n_slices))
    *prev_slices, last_slice = (items.filter(slice_id == n) for n in range(n_slices))

    if prev_slices:
        rows = _join_previous_hits(
            rows,
            [_materialize_hits(rows, part, benchmark.width) for part in prev_slices],
        )
        findings = _merge_findings(_scan_slice(rows, last_slice, benchmark.width))
    else:
        findings = _scan_slice(rows, last_slice, benchmark.width)
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, s: acc + s.end_word - s.start_word
    )
    threshold = Fraction(benchmark.min_share).limit_denominator()
    meets_threshold = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    item_ids = sort_array(array_distinct(array_compact("items")))
    return findings.withColumns(
        {
            "n_hit": n_hit,
            "item_ids": item_ids,
            "contaminated": (n_hit > 0) & meets_threshold,
        }
    )


def _scan_slice(rows: DataFrame, items: DataFrame, width: int) -> DataFrame:
    items_table = items.toArrow()
    texts = items_table["text"].cast(pa.large_binary()).combine_chunks()
    index = NgramIndex.build(items_table["item_id"].combine_chunks(), texts, width)
    broadcast_index = rows.sparkSession.sparkContext.broadcast(tuple(index))

    def scan(batches: Arrays) -> Arrays:
        return map(NgramIndex(*broadcast_index.value).scan, batches)

    # A generator blocks predicate pushdown below the scan, which would otherwise run twice.
    return rows.select("*", inline_outer(array(map_texts(col("text"), scan, FINDINGS))))


def _materialize_hits(rows: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Materialize the findings for each distinct text with at least one match."""
    matched_df = _scan_slice(rows, items, width).filter(size("spans") > 0)
    digest = text_digest(col("text")).alias("digest")
    return materialize(matched_df.select(digest, "spans", "items").distinct())


def _join_previous_hits(rows: DataFrame, hits: list[DataFrame]) -> DataFrame:
    """Add ``more_spans`` and ``more_items`` without shuffling rows with heavily duplicated text."""
    agg_exprs = [
        flatten(collect_list(n)).alias(f"more_{n}") for n in ("spans", "items")
    ]
    previous_hits = (
        reduce(DataFrame.unionByName, hits).groupBy("digest").agg(*agg_exprs)
    )
    rows = rows.withColumn("digest", text_digest(col("text")))
    summary_df = count_rows(rows, "digest").join(previous_hits, "digest", "left")
    n_findings = "coalesce(array_size(more_spans) + array_size(more_items), 1)"
    return join_summary(
        rows, summary_df, "digest", "more_spans IS NOT NULL", "left", n_findings
    )


def _merge_findings(findings: DataFrame) -> DataFrame:
    spans, items = (
        coalesce(concat(name, f"more_{name}"), col(name)) for name in ("spans", "items")
    )
    merged = aggregate(sort_array(spans), array().cast(f"array<{SPAN}>"), _append_span)
    return findings.withColumns({"spans": merged, "items": items})


def _append_span(spans: Column, span: Column) -> Column:
    """Append the next span in start order, merging it with the last if overlapping or adjacent."""
    last = try_element_at(spans, lit(-1))
    merged = last.withField("end_word", greatest(last.end_word, span.end_word))
    merged = merged.withField("end_byte", greatest(last.end_byte, span.end_byte))
    replaced = array_append(F.slice(spans, 1, size(spans) - 1), merged)
    return when(span.start_word <= last.end_word, replaced).otherwise(
        array_append(spans, span)
    )

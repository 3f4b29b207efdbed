"""Format chat logs for training, dropping conversations that are prefixes of longer ones.

A chat service logs the full history with every request, so a conversation of n exchanges is logged
n times and its first exchange would be trained on n times. Implemented entirely in Spark SQL.

The input has one row per turn: ``conv_id``, ``turn`` (an integer), ``role`` and ``text``. Other
columns are ignored, rows with a null ``conv_id`` are dropped, and rows are deduplicated on these
four columns. A null role becomes ``unknown`` and a null text becomes empty. Turns are ordered by
``turn``, nulls first, with ties broken by a content hash; only the relative order matters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    length,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from farflung.frames import broadcast_if_small
from farflung.llm.joins import MAX_BROADCAST_KEYS
from farflung.llm.texts import null_to_empty, text_digest
from farflung.workspace import materialize

# Turn numbers per segment. Partitioning by segment spreads a huge conversation across tasks.
SEGMENT_TURNS = 4096

_HASHES = ("hash_a", "hash_b")
_SEGMENT = ["conv_id", "segment"]
_PART = ["conv_id", "part"]
_FINGERPRINT = ["n_turns", *_HASHES]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``header`` (with %s for the role), text, then ``footer``. Defaults to ChatML."""

    header: str = "<|im_start|>%s\n"
    footer: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(logs: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Render the maximal conversations: ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text``.

    ``loss_spans`` holds the half-open code point ranges of the trained role's text, including
    footers. A conversation of up to ``SEGMENT_TURNS`` turns is returned as part 0. A longer one may
    be split into parts that concatenate, in order, to the full text. Empty input returns no rows.
    """
    turns = _normalise_turns(logs)
    indexed_turns = materialize(_index_and_hash_turns(turns))
    maximal = materialize(
        _drop_prefix_conversations(indexed_turns).select("conv_id", "n_copies")
    )
    parts = indexed_turns.groupBy(_SEGMENT).agg(
        floor(F.min("place") / SEGMENT_TURNS).alias("part")
    )
    n_segments = count("*").over(Window.partitionBy(*_PART))
    parts = materialize(
        parts.join(maximal, "conv_id").withColumn("n_segments", n_segments)
    )

    def render_parts(selected_parts: DataFrame, by: list[str]) -> DataFrame:
        selected_turns = turns.join(
            broadcast_if_small(selected_parts, MAX_BROADCAST_KEYS), _SEGMENT
        )
        return _render_turns(selected_turns.repartition(*by).distinct(), by, template)

    # Nearly all parts have one segment. Grouping those by the join keys needs only one shuffle.
    single_segment_df = render_parts(parts.filter("n_segments = 1"), _SEGMENT)
    return single_segment_df.unionByName(
        render_parts(parts.filter("n_segments > 1"), _PART)
    )


def find_maximal_conversations(logs: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for each maximal conversation.

    A conversation is maximal if it is not a prefix of a longer one. Conversations with identical
    roles and texts are deduplicated, keeping the smallest id.
    """
    return _drop_prefix_conversations(
        materialize(_index_and_hash_turns(_normalise_turns(logs)))
    )


def _normalise_turns(logs: DataFrame) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = null_to_empty("text")
    segment = coalesce(floor(col("turn") / SEGMENT_TURNS), lit(-(1 << 63)))
    return logs.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        text_digest(concat_ws(":", length(role), role, text)).alias("digest"),
    )


def _render_turns(turns: DataFrame, by: list[str], template: ChatTemplate) -> DataFrame:
    """Render turns into one row per part, using the ``by`` columns as the grouping key."""
    header = format_string(template.header, "role")
    body = concat("text", lit(template.footer))
    part_window = Window.partitionBy(*by).orderBy("turn", "digest")
    with_offsets = turns.withColumn(
        "end", F.sum(length(header) + length(body)).over(part_window)
    )
    rendered_turn = struct(
        "end",
        (col("end") - length(body)).alias("start"),
        concat(header, body).alias("text"),
        (col("role") == template.trained_role).alias("is_trained"),
    )
    grouped = with_offsets.groupBy(*dict.fromkeys([*by, "part", "n_copies"]))
    trained = F.filter("pieces", lambda p: p.is_trained)
    spans = transform(
        trained, lambda p: struct(p.start.alias("start"), p.end.alias("end"))
    )
    return grouped.agg(sort_array(collect_list(rendered_turn)).alias("pieces")).select(
        *_PART,
        size("pieces").alias("n_turns"),
        "n_copies",
        array_join("pieces.text", "").alias("text"),
        spans.alias("loss_spans"),
    )


def _index_and_hash_turns(turns: DataFrame) -> DataFrame:
    """Assign each distinct turn a 0-based index (``place``) and a 128-bit index/content hash."""
    distinct_turns = materialize(turns.select(*_SEGMENT, "turn", "digest").distinct())
    counts = distinct_turns.groupBy(_SEGMENT).count()
    offsets = counts.select(
        *_SEGMENT, _over_preceding_segments(F.sum("count")).alias("offset")
    )
    segment_window = Window.partitionBy(*_SEGMENT).orderBy("turn", "digest")
    index = col("offset") + row_number().over(segment_window) - 1
    hashes = {name: xxhash64(lit(name), "place", "digest") for name in _HASHES}
    indexed = (
        distinct_turns.join(offsets, _SEGMENT)
        .withColumn("place", index)
        .withColumns(hashes)
    )
    return indexed.select(*_SEGMENT, "place", *_HASHES)


def _drop_prefix_conversations(indexed_turns: DataFrame) -> DataFrame:
    """Anti-join full conversations against all proper prefixes, deduplicating both on the join key.

    Each prefix hash is a cumulative XOR of turn hashes. XOR is associative, so it is computed per
    segment and then combined with the hashes of the preceding segments.
    """
    xor_aggs = [bit_xor(name).alias(name) for name in _HASHES]
    segments = indexed_turns.groupBy(_SEGMENT).agg(
        count("*").alias("n_turns"), *xor_aggs
    )
    carry_cols = (
        _over_preceding_segments(bit_xor(name)).alias(f"carry_{name}")
        for name in _HASHES
    )
    window = _preceding_rows_window(Window.partitionBy(*_SEGMENT).orderBy("place"))
    prefix_hashes = (
        zeroifnull(bit_xor(name).over(window))
        .bitwiseXOR(col(f"carry_{name}"))
        .alias(name)
        for name in _HASHES
    )
    with_carry = indexed_turns.join(segments.select(*_SEGMENT, *carry_cols), _SEGMENT)
    prefixes = with_carry.select(
        col("place").alias("n_turns"), *prefix_hashes
    ).distinct()

    conversations = segments.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), *xor_aggs
    )
    deduped = conversations.groupBy(_FINGERPRINT)
    deduped = deduped.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    return deduped.join(prefixes, _FINGERPRINT, "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def _over_preceding_segments(agg_expr: Column) -> Column:
    return zeroifnull(
        agg_expr.over(
            _preceding_rows_window(Window.partitionBy("conv_id").orderBy("segment"))
        )
    )


def _preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)

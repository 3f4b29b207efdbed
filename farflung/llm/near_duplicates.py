"""Near-duplicate detection using MinHash LSH with tensored banding and exact verification.

Exact duplicates are collapsed to one representative first. Texts that share an LSH key form a
*bucket*. Every pair in a bucket is a candidate, but the pairs are never materialized. Instead,
likely candidates are partitioned into *blocks* of bounded size, and each task verifies one block
and returns only a spanning forest. This resolves nearly all pairs, even in a very large cluster of
near-duplicates. Buckets that still span multiple blocks and components are then resolved exactly,
with one pair of blocks per task. A bucket that spans too many blocks is first replaced by buckets
keyed on its texts' rarest shingles (prefix filtering). No candidates are dropped by a size cap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from farflung.frames import broadcast_if_small
from farflung.llm.components import connected_components
from farflung.llm.joins import MAX_BROADCAST_KEYS, join_summary
from farflung.llm.minhash import SKETCH_TYPE, MinHash
from farflung.llm.prefix_filter import rare_shingle_buckets
from farflung.llm.texts import map_texts, null_to_empty, text_digest
from farflung.operators.counting import count_rows
from farflung.workspace import materialize

BLOCK_TEXTS = 2_000
BLOCK_BYTES = 4 << 20

# Resolving a bucket replicates its texts to each of its blocks, which is only worthwhile up to
# roughly this many blocks.
MAX_CROSSED_BLOCKS = 8

# Approximate number of hub texts per anchor, replicated to all of its blocks to connect them.
_HUBS = 16


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each document.

    ``component_id`` is the smallest key in the document's connected component, and the document
    with that key is marked ``kept``. Texts are tokenized on ASCII whitespace, with A-Z lowercased.
    A text with fewer than ``minhash.width`` words is a single shingle. Null texts and texts with
    no words never match. Rows with a null key are excluded. The ``n_rows`` rows that share a key
    are treated as one document, using the text with the lowest SHA-256. Other columns are ignored,
    and empty input produces an empty result.
    """
    texts = docs.select(col(key).alias("id"), null_to_empty(text).alias("text")).dropna(
        subset="id"
    )
    sketches = materialize(_compute_sketches(texts, minhash))
    exact_duplicates = sketches.filter("n_shingles > 0").groupBy("digest")
    exact_duplicates = exact_duplicates.agg(
        F.min("id").alias("id"), count("*").alias("n_rows")
    )
    exact_duplicates = materialize(exact_duplicates.filter("n_rows > 1"))
    representatives = _with_exact_duplicate_group(
        sketches, exact_duplicates, col("id")
    ).filter("n_shingles > 0 AND id = group")
    representatives = representatives.select("id", "digest", "halves")

    members = materialize(_bucket_members(representatives))
    candidates = materialize(_fetch_candidate_texts(members, representatives, texts))
    parents = _verified_components(members, candidates, minhash)
    parents = broadcast_if_small(parents, MAX_BROADCAST_KEYS)

    grouped = _with_exact_duplicate_group(
        sketches, exact_duplicates.join(parents, "id", "left"), coalesce("parent", "id")
    )
    component = coalesce("parent", "group")
    return grouped.join(parents, "id", "left").select(
        col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
        col("n_versions").alias("n_rows"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row for the smallest key in each near-duplicate group.

    Rows with a null key cannot be identified and are all retained, as are texts with no words.
    """
    components = find_near_duplicates(docs, minhash, key, text)
    keep_flags = components.select(col(key).alias("id"), "kept", "n_rows")
    rows = docs.select(col(key).alias("id"), struct("*").alias("row"))
    keyed_rows = rows.filter("id IS NOT NULL")
    flagged_rows = join_summary(
        keyed_rows, keep_flags, "id", "NOT kept OR n_rows > 1", "left"
    )

    duplicates_by_key = flagged_rows.filter("kept").select("row.*").groupBy(key)
    deduplicated = duplicates_by_key.agg(
        min_by(struct("*"), text_digest(null_to_empty(text))).alias("row")
    )
    retained_dfs = (
        flagged_rows.filter("kept IS NULL"),
        deduplicated,
        rows.filter("id IS NULL"),
    )
    return reduce(DataFrame.union, (df.select("row.*") for df in retained_dfs))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per id with its text's ``digest``, ``n_shingles`` and ``halves``."""
    version = struct(
        text_digest(col("text")).alias("digest"),
        map_texts(col("text"), minhash.sketch, SKETCH_TYPE).alias("sketch"),
    )
    versions = texts.select("id", version.alias("version")).groupBy("id")
    deduplicated = versions.agg(
        F.min("version").alias("version"), count("*").alias("n_versions")
    )
    return deduplicated.select("id", "n_versions", "version.digest", "version.sketch.*")


def _with_exact_duplicate_group(
    sketches: DataFrame, exact_duplicates: DataFrame, name: Column
) -> DataFrame:
    """Add a ``group`` column: ``name`` for texts with exact duplicates, otherwise the text's id."""
    groups = exact_duplicates.select("digest", "n_rows", name.alias("group"))
    grouped = join_summary(sketches, groups, "digest", how="left")
    return grouped.withColumn("group", coalesce("group", "id"))


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return (``bucket``, ``id``, ``anchor``) for the LSH keys shared by multiple texts.

    A key can be shared only if both its halves are, so a text with no matches shuffles only its
    half-keys. A bucket's anchor identifies its most central text, the one with the most shared
    half-keys.
    """
    half_keys = representatives.select("id", explode("halves").alias("half"))
    texts = join_summary(
        half_keys, count_rows(half_keys, "half"), "half", "n_rows > 1"
    ).groupBy("id")
    texts = texts.agg(sort_array(collect_list("half")).alias("halves"))
    centrality = shiftleft(size("halves").cast("long"), 48)
    lsh_keys = (
        materialize(texts.filter(size("halves") > 1))
        .withColumn("rank", shiftrightunsigned(xxhash64("id"), 16) - centrality)
        .select("*", posexplode("halves").alias("place", "second"))
        .withColumn("first", explode(F.slice("halves", 1, col("place"))))
        .select(xxhash64("first", "second").alias("bucket"), "id", "rank")
    )
    buckets = lsh_keys.groupBy("bucket")
    buckets = buckets.agg(F.min("rank").alias("anchor"), count("*").alias("n_rows"))
    return join_summary(lsh_keys, buckets, "bucket", "n_rows > 1").select(
        "bucket", "id", "anchor"
    )


def _fetch_candidate_texts(
    members: DataFrame, representatives: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``text``, ``halves`` and the most central ``anchor`` for each id in any bucket."""
    anchors = materialize(members.groupBy("id").agg(F.min("anchor").alias("anchor")))
    anchors = broadcast_if_small(anchors, MAX_BROADCAST_KEYS)
    candidates = texts.join(anchors, "id", "left_semi").join(
        representatives.join(anchors, "id"), "id"
    )
    versions = candidates.filter(text_digest(col("text")) == col("digest"))
    return versions.select("id", "anchor", "halves", "text").distinct()


def _verified_components(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``parent`` of each ``id`` connected to a smaller id through verified matches."""
    sizes = candidates.select("id", "anchor", octet_length("text").alias("n_bytes"))
    assignments = materialize(_assign_blocks(sizes))
    parents = connected_components(
        _verify_candidates(_assign_anchor_tiles(assignments), candidates, minhash)
    )

    assignments = materialize(
        _with_components(assignments.select("id", "block"), parents)
    )
    unresolved = materialize(_find_unresolved_members(members, assignments))
    if not (wide_members := unresolved.filter("is_wide")).isEmpty():
        ids = materialize(wide_members.select("id").distinct())
        texts = candidates.join(broadcast_if_small(ids, MAX_BROADCAST_KEYS), "id")
        rebucketed = _find_unresolved_members(
            rare_shingle_buckets(texts, minhash), assignments
        )
        unresolved = materialize(
            unresolved.filter("NOT is_wide").unionByName(rebucketed)
        )
    if unresolved.isEmpty():
        return parents
    edges = _verify_candidates(
        _assign_cross_block_tiles(unresolved, sizes), candidates, minhash
    )
    return connected_components(parents.unionByName(edges))


def _assign_blocks(sizes: DataFrame) -> DataFrame:
    """Hash-partition each anchor's ``n_rows`` texts into ``n_blocks`` and add a ``block`` id."""
    blocks_needed = greatest(count("*") / BLOCK_TEXTS, F.sum("n_bytes") / BLOCK_BYTES)
    anchors = sizes.groupBy("anchor").agg(
        ceil(blocks_needed).alias("n_blocks"), count("*").alias("n_rows")
    )
    block = xxhash64("anchor", pmod(xxhash64("id"), col("n_blocks")))
    return join_summary(sizes, anchors, "anchor").withColumn("block", block)


def _assign_anchor_tiles(assignments: DataFrame) -> DataFrame:
    """Assign each text to its block's tile, replicating hubs to every block of their anchor."""
    is_hub = pmod(xxhash64("id", "anchor"), col("n_rows")) < _HUBS
    hubs = assignments.filter(is_hub).withColumn(
        "slot", explode(expr("sequence(0, n_blocks - 1)"))
    )
    tile_members = assignments.filter(~is_hub).select("id", col("block").alias("tile"))
    tile_members = tile_members.unionByName(
        hubs.select("id", xxhash64("anchor", "slot").alias("tile"))
    )
    return tile_members.withColumn("component", col("id"))


def _with_components(assignments: DataFrame, parents: DataFrame) -> DataFrame:
    """Add each text's current ``component`` and that component's ``size``."""
    assignments = assignments.join(
        broadcast_if_small(parents, MAX_BROADCAST_KEYS), "id", "left"
    )
    assignments = assignments.select(
        "id", "block", coalesce("parent", "id").alias("component")
    )
    with_sizes = join_summary(
        assignments, count_rows(assignments, "component"), "component"
    )
    return with_sizes.withColumnRenamed("n_rows", "size")


def _find_unresolved_members(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple blocks and multiple components.

    ``is_stray`` flags minority members, those outside their bucket's largest component. Every
    missing edge has a minority endpoint, so pairs within a very large component are not compared
    again.
    """
    members = members.join(broadcast_if_small(assignments, MAX_BROADCAST_KEYS), "id")
    is_unresolved = (F.min("block") != F.max("block")) & (
        F.min("component") != F.max("component")
    )
    buckets = members.groupBy("bucket").agg(
        is_unresolved.alias("is_open"),
        (approx_count_distinct("block", 0.3) > MAX_CROSSED_BLOCKS).alias("is_wide"),
        max_by("component", "size").alias("largest"),
        count("*").alias("n_rows"),
    )
    is_minority = (col("component") != col("largest")).alias("is_stray")
    unresolved = join_summary(members, buckets, "bucket", "is_open")
    return unresolved.select(
        "bucket", "id", "block", "component", "is_wide", is_minority
    )


def _assign_cross_block_tiles(unresolved: DataFrame, sizes: DataFrame) -> DataFrame:
    """Partition minority members into new blocks and pair each with the blocks in its buckets."""
    minority = unresolved.filter("is_stray").drop("block")
    minority_blocks = _assign_blocks(
        materialize(sizes.join(minority, "id", "left_semi"))
    )
    minority = materialize(
        minority.join(
            minority_blocks.select("id", col("block").alias("stray_block")), "id"
        )
    )

    def assign_tiles(
        source: DataFrame, target: DataFrame, target_block_col: str
    ) -> DataFrame:
        joined = source.join(
            materialize(target.select("bucket", target_block_col).distinct()), "bucket"
        )
        return joined.select(
            "id", "component", xxhash64("stray_block", "block").alias("tile")
        )

    minority_tiles = assign_tiles(minority, unresolved, "block")
    member_tiles = assign_tiles(unresolved, minority, "stray_block")
    return minority_tiles.unionByName(member_tiles).distinct()


def _verify_candidates(
    tile_members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Join candidate texts to their assigned tiles and return the edges verified in each tile."""
    id_type = candidates.schema["id"].dataType.simpleString()
    tile_texts = tile_members.hint("merge").join(candidates, "id")
    tiles = tile_texts.select("tile", "component", "halves", "text").groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: minhash.link(tile), f"id {id_type}, parent {id_type}"
    )

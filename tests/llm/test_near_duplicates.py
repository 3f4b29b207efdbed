"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from farflung.frames import create_small_dataframe
from farflung.llm import joins, near_duplicates, queries
from farflung.llm.components import connected_components
from farflung.llm.minhash import MinHash
from farflung.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from farflung.llm.prefix_filter import rare_shingle_buckets
from tests.llm import plainly
from tests.llm.plainly import generate_words

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def assert_matches_brute_force(spark, docs, width):
    result_df = find_near_duplicates(
        create_small_dataframe(spark, docs, DOCUMENTS_SCHEMA), MinHash(width)
    ).drop("n_rows")
    assert sorted(result_df.collect()) == plainly.near_duplicates(docs, width)


def replace_random_words(words, n_edits, rng):
    positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"x{rng.random()}" if n in positions else word for n, word in enumerate(words)
    )


def test_sample_documents_match_brute_force(spark, datasets):
    docs = plainly.table(datasets["small"], "documents", "doc_id", "text")
    result_df = queries.near_duplicate_groups(spark, datasets["small"])
    assert sorted(result_df.collect()) == plainly.near_duplicates(docs, 2)


@pytest.mark.parametrize("width", [2, 5])
def test_edge_case_texts_and_pairs_at_similarity_threshold(spark, width):
    long_doc = generate_words(0, 100_000)
    texts = [None, "", " \t\n", None, "One", "ONE ", "one one", "one one one"]
    texts += ["É", "é", "a\u00a0b", "a b"]
    texts += [
        " ".join(words) for words in (long_doc, long_doc[:80_100], long_doc[30_000:])
    ]
    for seed, n_shingles in ((1, 80), (2, 79)):
        texts += [
            " ".join(generate_words(seed, n + width - 1)) for n in (100, n_shingles)
        ]
    assert_matches_brute_force(
        spark, [(2**40 - n, text) for n, text in enumerate(texts)], width
    )


@pytest.mark.parametrize(
    ("broadcast_keys", "crossed"), [(10**6, 0), (10**6, 1000), (20, 8)]
)
def test_splitting_skewed_groups_into_small_blocks_preserves_matches(
    spark, monkeypatch, broadcast_keys, crossed
):
    monkeypatch.setattr(near_duplicates, "MAX_CROSSED_BLOCKS", crossed)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(near_duplicates, "_HUBS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(joins, "MAX_LIGHT_ROWS", 10)
    rng = random.Random(0)
    chain = generate_words(3, 400)
    texts = [" ".join(generate_words(0, 50))] * 150
    texts += [
        replace_random_words(generate_words(1, 100), rng.randint(1, 6), rng)
        for _ in range(150)
    ]
    texts += [
        " ".join(generate_words(2, 60) + generate_words(10 + n // 2, 10 + n % 2))
        for n in range(80)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts, -50)), 2)


def test_common_passage_alone_creates_no_rare_shingle_bucket(spark):
    docs = [
        (n, " ".join(generate_words(0, 85) + generate_words(n, 15)))
        for n in range(1, 300)
    ]
    docs_df = create_small_dataframe(
        spark, [*docs, (0, docs[0][1] + " end")], "id bigint, text string"
    )
    assert {row.id for row in rare_shingle_buckets(docs_df, MinHash(2)).collect()} == {
        0,
        1,
    }


def test_deduplication_preserves_schema_and_keeps_one_row_per_group(spark):
    duplicate_text = " ".join(generate_words(0, 60))
    other_text = " ".join(generate_words(1, 60))
    docs = [
        (3, duplicate_text),
        (2, duplicate_text + " more"),
        (2, duplicate_text + " more"),
        (4, other_text),
        (4, "second text"),
    ]
    docs += [(None, duplicate_text), (None, duplicate_text), (5, None), (6, None)]
    schema = "kept string, doc_id bigint, text string, `row.id` int, row int"
    docs_df = create_small_dataframe(
        spark, [("own", *doc, 1, 2) for doc in docs], schema
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    min_digest_text = min(other_text, "second text", key=plainly.sha256)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(map(str, map(tuple, deduplicated_df.collect()))) == sorted(
        str(("own", *doc, 1, 2)) for doc in [docs[1], (4, min_digest_text), *docs[5:]]
    )


@pytest.mark.usefixtures("only_asked_broadcasts")
def test_null_keys_cause_no_skew_when_many_rows_are_dropped(spark, monkeypatch):
    for module in (joins, near_duplicates):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", 20)
    monkeypatch.setattr(joins, "MAX_LIGHT_ROWS", 10)
    docs_df = spark.range(0, 300, 1, 5).selectExpr(
        "array(NULL, 1, id)[id % 3] AS doc_id", "'a' text"
    )
    rows = (
        drop_near_duplicates(docs_df).select("doc_id", spark_partition_id()).collect()
    )

    assert sorted((doc_id for doc_id, _ in rows), key=str) == [1] + [None] * 100
    assert len({partition_id for doc_id, partition_id in rows if doc_id is None}) == 5


def test_empty_input(spark):
    assert (
        drop_near_duplicates(
            create_small_dataframe(spark, [], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )


def test_half_key_collision_rate_matches_theory():
    minhash = MinHash(width=1)
    texts = [
        " ".join(generate_words(seed, n)) for seed in range(1500) for n in (100, 80)
    ]
    (sketches,) = minhash.sketch([pa.array(texts, pa.large_binary())])
    halves = np.array(sketches.field("halves").to_pylist())
    n_matches = (halves[0::2] == halves[1::2]).sum(axis=1)
    p_match = 0.8**minhash.half_size

    assert n_matches.mean() == pytest.approx(minhash.n_halves * p_match, rel=0.02)
    assert n_matches.var() == pytest.approx(
        minhash.n_halves * p_match * (1 - p_match), rel=0.12
    )
    assert minhash.miss_probability(0.8) < 1e-5 < 0.999 < minhash.miss_probability(0.1)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((n, 199) for n in range(100, 200)), (300, 300)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] * 2
    result_df = connected_components(
        create_small_dataframe(spark, edges, "id bigint, parent bigint")
    )
    expected = plainly.components(range(301), edges)
    assert sorted(result_df.collect()) == [
        (n, root) for n, root in expected.items() if n != root
    ]

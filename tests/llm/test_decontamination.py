"""Test benchmark decontamination against a brute-force n-gram search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, concat_ws, lit, spark_partition_id

from farflung.frames import create_small_dataframe
from farflung.llm import decontamination, joins, ngram_index, queries
from farflung.llm.decontamination import (
    Benchmark,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from farflung.llm.ngram_index import NgramIndex
from tests.llm import plainly
from tests.llm.plainly import generate_words

# Synthetic benchmark items and documents.
ITEM_WORDS = generate_words(0, 30)
BENCHMARK_ITEMS = [
    (9, " ".join(ITEM_WORDS)),
    (10, " ".join(ITEM_WORDS[10:] + generate_words(1, 5))),
    (10, "Größe, two"),
    (11, "größe two"),
    (11, "größe two"),
    (None, "nameless item"),
    (12, None),
    (13, "?!"),
]
TEXTS = [
    None,
    "",
    " ".join(ITEM_WORDS[:12]),
    " ".join(ITEM_WORDS[12:24]),
    "; ".join(ITEM_WORDS[:13]).upper(),
    " ".join(["Él"] + ITEM_WORDS + generate_words(1, 5)) + "! And größe-TWO.",
    " ".join(ITEM_WORDS[:13] + generate_words(2, 247)),
    " ".join(ITEM_WORDS[:13] + generate_words(2, 248)),
    " ".join(generate_words(3, 100_000) + ITEM_WORDS[-13:]),
    "GRÖßE two",
    "a nameless item",
    "a nameless item",
]


@pytest.fixture
def benchmark(spark):
    return Benchmark(
        create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id bigint, text string")
    )


@pytest.fixture
def docs(spark):
    rows = [(None, text, "own", n) for n, text in enumerate(TEXTS)]
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string, spans string, row int"
    )


@pytest.mark.parametrize("slice_bytes", [decontamination.MAX_SLICE_BYTES, 130])
def test_edge_cases_with_single_or_multiple_broadcasts(
    docs, benchmark, monkeypatch, slice_bytes
):
    monkeypatch.setattr(decontamination, "MAX_SLICE_BYTES", slice_bytes)
    rows = find_contamination(docs, benchmark).orderBy("row").collect()
    overlaps = [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in rows
    ]
    assert overlaps == [
        plainly.compute_overlap(text, BENCHMARK_ITEMS) for text in TEXTS
    ]
    assert [span[:2] for span in rows[5].spans] == [(1, 36), (37, 39)]


@pytest.mark.usefixtures("only_asked_broadcasts")
@pytest.mark.parametrize("broadcast_keys", [joins.MAX_BROADCAST_KEYS, 40])
def test_frequent_texts_cause_no_skew_across_slices(
    spark, benchmark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(decontamination, "MAX_SLICE_BYTES", 130)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(joins, "MAX_LIGHT_ROWS", 10)
    variants = array(lit(TEXTS[5]), lit("clean"), concat_ws(" ", lit(TEXTS[5]), "id"))
    docs = spark.range(0, 300, 1, 5).select("id", variants[col("id") % 3].alias("text"))
    rows = (
        find_contamination(docs, benchmark)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert sorted(row.id for row in rows) == list(range(300))
    assert all(
        (row.n_hit, row.item_ids)
        == plainly.compute_overlap(row.text, BENCHMARK_ITEMS)[1:3]
        for row in rows
    )
    assert len({(row.text, row.task) for row in rows if row.id % 3 < 2}) == 2 * 5


def test_drop_contaminated_preserves_clean_rows(docs, benchmark):
    clean_rows = [
        row
        for row in docs.collect()
        if not plainly.compute_overlap(row.text, BENCHMARK_ITEMS)[3]
    ]
    assert drop_contaminated(docs, benchmark).collect() == clean_rows


def test_removes_only_contaminated_spans(docs, benchmark):
    cleaned_df = cut_contaminated_spans(docs, benchmark)
    texts = [row.text for row in cleaned_df.collect()]
    assert cleaned_df.dtypes == docs.dtypes
    assert texts[:6] + texts[9:] == [*TEXTS[:4], "", "Él ! And .", TEXTS[9], "a ", "a "]
    assert texts[8].split() == generate_words(3, 100_000)


def test_empty_tables(docs, benchmark):
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert (
        drop_contaminated(docs, Benchmark(benchmark.items.limit(0))).collect()
        == docs.collect()
    )


@settings(deadline=None)
@given(
    *[st.lists(st.text("aB é.", max_size=24), min_size=1, max_size=6)] * 2,
    st.booleans(),
)
def test_hits_are_verified_even_if_all_hashes_collide(items, texts, force_collisions):
    with pytest.MonkeyPatch.context() as patch:
        if force_collisions:
            patch.setattr(
                ngram_index, "chain_hashes", lambda hashes, _: np.zeros_like(hashes)
            )
        item_ids = pa.array(map(str, range(len(items))))
        index = NgramIndex.build(item_ids, pa.array(items, pa.large_binary()), 3)
        results = index.scan(pa.array(texts, pa.large_binary())).to_pylist()
    for text, result in zip(texts, results, strict=True):
        n_hit = sum(span["end_word"] - span["start_word"] for span in result["spans"])
        expected = plainly.compute_overlap(text, list(enumerate(items)), 3)
        assert (result["n_words"], n_hit, result["items"]) == expected[:3]


def test_sample_documents_are_scanned_once_without_a_shuffle(spark, datasets, capsys):
    items = plainly.table(datasets["small"], "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in plainly.table(datasets["small"], "documents", "doc_id", "text"):
        n_words, n_hit, item_ids, contaminated = plainly.compute_overlap(text, items)
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                plainly.sha256(",".join(item_ids)),
                contaminated,
            )
        )
    result_df = queries.benchmark_overlap(spark, datasets["small"])
    result_df.filter("contaminated").explain()
    plan = capsys.readouterr().out

    assert result_df.collect() == expected
    assert any(row[-1] for row in expected)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

"""Tests for each corpus pipeline stage, using documents seeded with known cases."""

import pytest

import corpus_pipeline
from farflung.frames import create_small_dataframe
from farflung.llm import queries
from tests.llm import plainly

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_consumes_previous_stage_output(spark, datasets):
    folder = datasets["small"]
    texts = dict(plainly.table(folder, "documents", "doc_id", "text"))
    items = plainly.table(folder, "benchmark", "item_id", "text")
    quality_ids = [
        row.doc_id
        for row in queries.quality_scores(spark, folder).collect()
        if row.predicted
    ]
    deduped_ids = [
        n
        for n, *_, is_canonical in plainly.near_duplicates(
            [(n, texts[n]) for n in quality_ids], 5
        )
        if is_canonical
    ]
    uncontaminated_ids = [
        n for n in deduped_ids if not plainly.compute_overlap(texts[n], items)[3]
    ]
    encoded = [
        (n, plainly.tokenizer().encode_ordinary(texts[n])) for n in uncontaminated_ids
    ]

    assert (
        len(texts)
        > len(quality_ids)
        > len(deduped_ids)
        > len(uncontaminated_ids)
        > len(texts) / 2
    )
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == [
        (n, token_ids, len(token_ids), True) for n, token_ids in encoded
    ]


@pytest.mark.parametrize(
    ("number", "kept"),
    [
        (0, [1, 1, 2, 6, None]),
        (1, [1, 3, 4, 5, 6, None]),
        (2, [1, 1, 2, 3, 4, 5, None]),
        (3, [1, 1, 2, 3, 4, 5, 6, None]),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows(spark, datasets, number, kept):
    folder = datasets["small"]
    labels = dict(plainly.table(folder, "labels", "doc_id", "quality"))
    items = plainly.table(folder, "benchmark", "item_id", "text")
    clean_text = next(
        text
        for doc_id, text in plainly.table(folder, "documents", "doc_id", "text")
        if labels.get(doc_id)
        and len(text) > 2000
        and not plainly.compute_overlap(text, items)[1]
    )
    contaminated_text = "\n".join(text for _, text in items[:5])
    docs = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text + " End."),
        (3, None),
        (4, ""),
        (5, "SPAM!! " * 100_000),
    ]
    docs += [(6, contaminated_text), (None, clean_text)]
    schema = f"{DOCUMENTS_SCHEMA}, score string, kept string, contaminated string, ids string"
    df = create_small_dataframe(
        spark, [(*doc, None, None, None, *"abcd") for doc in docs], schema
    )
    _, stage = corpus_pipeline.STAGES[number]
    result = stage(spark, df, folder)

    assert sorted((row.doc_id for row in result.collect()), key=str) == kept
    assert stage(spark, df.limit(0), folder).collect() == []
    if stage is not corpus_pipeline.tokenize:
        assert result.dtypes == df.dtypes and result.exceptAll(df).isEmpty()

"""Test that each corpus job expressible in SQL matches its reference query."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farflung.llm import queries
from tests.comparing import assert_same_rows, run_sql, get_reference_sql
from tests.llm.plainly import generate_words

JOBS = [
    queries.chat_transcripts,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.archive_round_trip,
    queries.embedding_neighbours,
]

# Synthetic texts, chat turns and vectors, with null and duplicate IDs.
PASSAGE = " ".join(generate_words(0, 40))
IDS = [None, 0, 0, 0, 1, 2, 3, 20, 40, -20]
TEXTS = [PASSAGE] * 3 + [
    "Größe",
    None,
    "",
    f"{PASSAGE} 🙂",
    PASSAGE.upper(),
    "a\0b",
    "a",
]
VECTORS = [
    [1, 1],
    [2, 1],
    [2, 1],
    [1, 2],
    None,
    [0, 0],
    [1, None],
    [1, 2],
    [math.nan, 1],
    [-1, 3],
]
EDGE_CASE_TABLES = {
    "documents": {"doc_id": IDS, "text": TEXTS},
    "benchmark": {"item_id": IDS, "text": TEXTS[::-1]},
    "pages": {"page_id": IDS, "url": TEXTS[::-1], "html": TEXTS},
    "embeddings": {
        "vec_id": IDS,
        "embedding": pa.array(VECTORS, pa.list_(pa.float32())),
    },
    "conversations": {
        "conv_id": [None, 0, 1, 1, 2, 3, 4, 4, 4, 4],
        "turn": [0, 0, 0, 1, 0, 0, None, 5, 5, 10**6],
        "role": ["user"] * 3 + ["assistant", None, None] + ["user", "assistant"] * 2,
        "text": TEXTS,
    },
}


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_sample_tables(spark, datasets, job):
    data_dir = datasets["small"]
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, get_reference_sql(job)))


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_edge_case_tables(spark, tmp_path, job):
    for name, columns in EDGE_CASE_TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    assert_same_rows(job(spark, tmp_path), run_sql(tmp_path, get_reference_sql(job)))

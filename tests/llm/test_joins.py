"""Test that summary joins neither lose rows nor shuffle a hot key into a single partition."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from farflung.llm import joins
from farflung.llm.joins import join_summary
from farflung.operators.counting import count_rows


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_keys", [joins.MAX_BROADCAST_KEYS, 10])
def test_matched_and_unmatched_hot_keys_cause_no_skew(
    spark, monkeypatch, broadcast_keys, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(joins, "MAX_LIGHT_ROWS", 10)
    df = spark.range(0, 900, 1, 5).select(
        "id", expr("if(id % 3 = 2, id, id % 3) AS key")
    )
    summary_df = count_rows(df, "key")
    joined_df = join_summary(df, summary_df, "key", "key % 2 = 0", how)

    expected_df = df.join(summary_df.filter("key % 2 = 0"), "key", how)
    assert sorted(joined_df.collect()) == sorted(expected_df.collect())
    key_partitions = joined_df.select("key", spark_partition_id()).distinct().collect()
    assert sum(key < 2 for key, _ in key_partitions) == (5 if how == "inner" else 10)

"""Test working directory resolution and that existing output is never overwritten."""

from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from farflung.operators.merged_table import MergedTable
from farflung.plans.loading import fact_csv_load, fact_merge_and_rescale
from farflung.sources.tables import read_table
from farflung.workspace import get_shared_folder
from tests.comparing import assert_same_rows


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
    assert get_shared_folder(session) == "hdfs:///work"


def test_cluster_master_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", {}))


def test_local_master_falls_back_to_temp_dir():
    session = make_mock_session("local[2]", {})
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_csv_load_accounts_for_every_line_and_never_overwrites(
    spark, datasets, tmp_path
):
    lines_df = read_table(spark, datasets["awkward"], "fact_lines")
    loaded_df = fact_csv_load(spark, datasets["awkward"], folder=str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "table" / "outcome=rejected"))
    rejected_df = rejected_df.select("line_id", "file_name", "reject.line")

    assert loaded_df.count() + rejected_df.count() == lines_df.count()
    assert rejected_df.exceptAll(lines_df).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        fact_csv_load(spark, datasets["awkward"], folder=str(tmp_path))


def test_merge_is_idempotent_and_order_independent(spark, datasets, tmp_path):
    history_df = read_table(spark, datasets["awkward"], "trans_facts")
    feed_df = read_table(spark, datasets["awkward"], "fact_feed")

    def run_merge(updates_df, folder):
        tables = {"trans_facts": history_df, "fact_feed": updates_df}
        fact_merge_and_rescale(
            spark, tables, rows_per_range=100, folder=str(tmp_path / folder)
        )
        return MergedTable(spark, str(tmp_path / folder), "fact_id").read()

    expected = run_merge(feed_df, "whole").toArrow()
    files = set(tmp_path.rglob("*"))
    assert_same_rows(run_merge(feed_df, "whole"), expected)
    assert set(tmp_path.rglob("*")) == files
    run_merge(feed_df.filter("revision > 1"), "parts")
    assert_same_rows(run_merge(feed_df.filter("revision = 1"), "parts"), expected)


def test_merge_rewrites_only_changed_partitions(spark, tmp_path):
    def make_feed(*rows):
        return spark.createDataFrame(rows, "id bigint, revision int, value string")

    table = MergedTable(spark, str(tmp_path), "id")
    table.create(
        spark.range(100).selectExpr("id", "'old' AS value"),
        make_feed((5, 3, "kept")),
        10,
    )
    table.merge(make_feed((5, 2, "late"), (42, 2, "new"), (1000, 1, "added")))

    rewritten = {
        path.name for path in tmp_path.glob("versions/version-000001/*/key_range=*")
    }
    assert rewritten == {"key_range=4", "key_range=100"}
    expected_upserts = [(5, "kept", 3), (42, "new", 2), (1000, "added", 1)]
    assert sorted(table.read().filter("value != 'old'").collect()) == expected_upserts
    assert table.read().count() == 101

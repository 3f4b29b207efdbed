"""Streaming jobs must match the batch result regardless of micro-batching, restarts and failures."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count, groupby
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from farflung.plans import inputs
from farflung.sources.sinks import ResultFolder
from farflung.streaming import alerts, centres, ingest, monitoring
from tests import brute_force as bf
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows, run_sql, get_reference_sql

STREAMS = {
    ingest.stream_fact_line_ingest: "fact_lines",
    alerts.stream_conn_alerts: "conn_feed",
    alerts.stream_alert_bursts: "conn_feed",
    alerts.stream_top_outliers: "conn_feed",
    alerts.stream_fact_alert_upsert: "fact_feed",
    monitoring.stream_cluster_hourly_stats: "conn_feed",
    monitoring.stream_feature_stats: "conn_feed",
    monitoring.stream_new_categories: "conn_feed",
}


class LandingZone:
    """A copy of a dataset with one table replaced by a directory that tests add files to incrementally."""

    def __init__(self, source: str, root: Path, name: str):
        self.name = name
        self.tables = str(root / "tables")
        self.folder = str(root / "job")
        shutil.copytree(
            source, self.tables, ignore=shutil.ignore_patterns(f"{name}.parquet")
        )
        self._files = Path(self.tables, f"{name}.parquet")
        self._files.mkdir()
        self.rows = pq.read_table(f"{source}/{name}.parquet").to_pylist()
        random.Random(1).shuffle(self.rows)

    def land(self, rows: list[dict]) -> None:
        file_index = len(list(self._files.iterdir()))
        pq.write_table(
            made_up.to_arrow_table(self.name, rows), self._files / "_landing"
        )
        (self._files / "_landing").rename(self._files / f"{file_index}.parquet")

    def run(self, spark, job):
        return job(spark, self.tables, folder=self.folder)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_result_matches_reference_sql_after_each_restart(
    spark, datasets, tmp_path, monkeypatch, job
):
    landing = LandingZone(datasets["awkward"], tmp_path, STREAMS[job])
    for rows in (landing.rows[0::2], landing.rows[1::2] + landing.rows[:50]):
        landing.land(rows)
        assert_same_rows(
            landing.run(spark, job), run_sql(landing.tables, get_reference_sql(job))
        )
        # Disable table reads so later runs must reuse the model saved in the job directory.
        for module in (inputs, monitoring):
            monkeypatch.setattr(module, "read_table", None)
    assert_same_rows(
        landing.run(spark, job), run_sql(landing.tables, get_reference_sql(job))
    )


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before storing", "after storing"]
)
def test_failed_batch_is_counted_exactly_once(
    spark, datasets, tmp_path, monkeypatch, stored
):
    job = monitoring.stream_cluster_hourly_stats
    original_put = ResultFolder.put
    landing = LandingZone(datasets["awkward"], tmp_path, "conn_feed")

    def failing_put(*args):
        if stored:
            original_put(*args)
        raise OSError("stopped by the test")

    landing.land(landing.rows[0::3])
    landing.run(spark, job)
    landing.land(landing.rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ResultFolder, "put", failing_put)
        landing.run(spark, job)
    landing.land(landing.rows[2::3])
    assert_same_rows(
        landing.run(spark, job), run_sql(datasets["awkward"], get_reference_sql(job))
    )


def test_file_arriving_mid_run_is_audited_atomically(
    spark, datasets, tmp_path, monkeypatch
):
    landing = LandingZone(datasets["awkward"], tmp_path, "fact_lines")
    job = ingest.stream_fact_line_ingest
    await_termination = StreamingQuery.awaitTermination
    file_names = (f"{n}.csv" for n in count())

    def land_next_file():
        file_name = next(file_names)
        landing.land([row | {"file_name": file_name} for row in landing.rows])

    def await_with_new_files(query):
        land_next_file()
        await_termination(query)
        land_next_file()

    land_next_file()
    with monkeypatch.context() as patch:
        patch.setattr(StreamingQuery, "awaitTermination", await_with_new_files)
        audit_rows = landing.run(spark, job).collect()
    assert {row.n_loaded + row.n_rejected for row in audit_rows} == {len(landing.rows)}
    assert_same_rows(
        landing.run(spark, job), run_sql(landing.tables, get_reference_sql(job))
    )


def test_rejects_restart_with_different_rule(spark, datasets, tmp_path):
    alerts.stream_conn_alerts(spark, datasets["single"], folder=str(tmp_path))
    with pytest.raises(ValueError, match="another rule"):
        alerts.stream_conn_alerts(
            spark, datasets["single"], top_n=5, folder=str(tmp_path)
        )


def test_running_stream_processes_new_files(spark, datasets, tmp_path):
    landing = LandingZone(datasets["awkward"], tmp_path, "conn_feed")
    centres_store = ResultFolder(spark, f"{landing.folder}/centres")
    landing.land([])
    with ThreadPoolExecutor(1) as pool:
        options = {"folder": landing.folder, "every_seconds": 1}
        future = pool.submit(
            centres.stream_centre_updates, spark, landing.tables, **options
        )
        try:
            for n_days, day in enumerate(
                sorted({row["sent_at"].day for row in landing.rows}), 1
            ):
                landing.land([row for row in landing.rows if row["sent_at"].day == day])
                deadline = time.monotonic() + 300
                while len(centres_store.finished()) < n_days and not future.done():
                    assert time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_daily_updates(future.result(), datasets["awkward"])


def test_revisions_update_and_retract_alert(spark, datasets, tmp_path):
    landing = LandingZone(datasets["awkward"], tmp_path, "fact_feed")
    steps = [(1, 1e6, [1]), (2, 2e6, [2]), (4, 5, []), (3, 3e6, [])]
    for revision, amount, expected_revisions in steps:
        record = made_up.fact(
            fact_id=1, revision=revision, sent_at=made_up.START_TIME, trans_amt=amount
        )
        landing.land([record])
        result_df = landing.run(spark, alerts.stream_fact_alert_upsert)
        assert [row.revision for row in result_df.collect()] == expected_revisions


def test_identical_rows_are_deduplicated_to_one_rocksdb_key(spark, datasets, tmp_path):
    landing = LandingZone(datasets["awkward"], tmp_path, "conn_feed")
    landing.land(
        [made_up.make_connection(conn_id=1, sent_at=made_up.START_TIME)] * 20_000
    )
    result_df = landing.run(spark, monitoring.stream_feature_stats)

    assert {row.n_rows for row in result_df.collect()} == {1}
    assert "RocksDB" in Path(landing.folder, "checkpoint", "offsets", "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def assert_daily_updates(result_df, data_dir: str) -> None:
    centre_rows = bf.load(data_dir, "conn_centres")
    divisors = bf.population_divisors(bf.conn_numbers(bf.load(data_dir, "connections")))
    current_centres = bf.conn_numbers(centre_rows)
    weights = np.ones(len(centre_rows))
    feed = sorted(bf.load(data_dir, "feed"), key=lambda row: row["sent_at"])
    for _, rows in groupby(feed, lambda row: row["sent_at"].date()):
        points = bf.conn_numbers(list(rows))
        clusters, _ = bf.assign(points, current_centres, divisors)
        for cluster in set(clusters):
            total = weights[cluster] * current_centres[cluster] + points[
                clusters == cluster
            ].sum(axis=0)
            weights[cluster] += (clusters == cluster).sum()
            current_centres[cluster] = total / weights[cluster]

    assert [
        tuple(row.values()) for row in collect_rows(result_df.sort("centre_id"))
    ] == [
        (row["centre_id"], pytest.approx(centre, rel=1e-10, abs=1e-10), weight)
        for row, centre, weight in zip(centre_rows, current_centres, weights)
    ]


@pytest.mark.parametrize("dataset", ["small", "single"])
def test_daily_centre_updates_match_brute_force(spark, datasets, dataset):
    assert_daily_updates(
        centres.stream_centre_updates(spark, datasets[dataset]), datasets[dataset]
    )


def test_centre_updates_skip_completed_days_and_reprocess_on_late_data(
    spark, datasets, tmp_path
):
    landing = LandingZone(datasets["awkward"], tmp_path, "conn_feed")
    late_rows = [
        row for row in landing.rows if row["sent_at"].day == 7 and row["conn_id"] % 2
    ]
    centres_store = ResultFolder(spark, f"{landing.folder}/centres")

    landing.land([row for row in landing.rows if row not in late_rows])
    landing.run(spark, centres.stream_centre_updates)
    assert len(centres_store.finished()) == 3
    landing.land(late_rows)
    for _ in range(2):
        assert_daily_updates(
            landing.run(spark, centres.stream_centre_updates), datasets["awkward"]
        )
        assert len(centres_store.finished()) == 5
        landing.land(landing.rows[:20])

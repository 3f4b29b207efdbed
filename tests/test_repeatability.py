"""The same input and seed must flag the same rows regardless of partitioning."""

import pytest

from farflung.operators import points
from farflung.plans import clustering, detection, exploration
from farflung.sources.tables import TextFiles, read_table

LAYOUTS = [(1, True), (4, False), (13, False), (13, True)]


@pytest.mark.parametrize(
    ("job", "table", "dataset"),
    [
        (detection.fact_outlier_job, "fact_lines", "medium"),
        (detection.conn_outlier_job, "conn_lines", "small"),
        (detection.line_outlier_job, "conn_lines", "medium"),
        (detection.fact_weekly_outliers, "trans_facts", "small"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_outliers_are_independent_of_partitioning_up_to_rounding(
    spark, datasets, monkeypatch, job, table, dataset
):
    def collect_outliers(
        n_partitions: int, is_balanced: bool
    ) -> tuple[list[str], float]:
        monkeypatch.setattr(points, "_MAX_ROWS_TO_BALANCE", 10**6 if is_balanced else 0)
        df = read_table(spark, datasets[dataset], table).repartition(n_partitions)
        flagged_df = (
            job(spark, {table: df}).withColumnRenamed("dist", "sq_dist").drop("centres")
        )
        above_margin_df = flagged_df.filter("sq_dist > threshold * (1 + 1e-7)").drop(
            "sq_dist", "threshold"
        )
        return (
            sorted(map(str, above_margin_df.collect())),
            flagged_df.selectExpr("max(threshold)").first()[0],
        )

    (expected, threshold), *other_results = (
        collect_outliers(*layout) for layout in LAYOUTS
    )
    assert len(expected) > 90
    assert other_results == [(expected, pytest.approx(threshold, rel=1e-7))] * len(
        other_results
    )


def test_spark_ml_model_is_independent_of_partitioning(spark, datasets):
    def get_cluster_sizes(n_partitions: int) -> list:
        df = read_table(spark, datasets["small"], "net_connections").repartition(
            n_partitions
        )
        model_df = clustering.conn_ml_model_fit_and_save(
            spark, {"net_connections": df}, k=30
        )
        return sorted(model_df.select("cluster", "n_rows").collect())

    assert get_cluster_sizes(1) == get_cluster_sizes(13)


def test_text_file_sample_is_independent_of_split_size(spark, datasets, tmp_path):
    lines_df = read_table(spark, datasets["small"], "conn_lines").select("line")
    lines_df.write.text(path := str(tmp_path / "lines"))

    def collect_sample(split_bytes: str) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        export_df = exploration.line_sample_export_job(session, TextFiles(path), k=5)
        return sorted(export_df.select("export_line").collect())

    assert collect_sample("9000") == collect_sample("128m") != []

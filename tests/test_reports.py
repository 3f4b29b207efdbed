"""Reports are emitted by default and never truncated. The input lines are synthetic test data."""

import logging

import pytest

from farflung import reporting
from farflung.frames import create_small_dataframe
from farflung.plans import detection, exploration
from farflung.sources.layouts import CONNECTIONS, FACTS
from tests import made_up
from tests.comparing import parse_logged_reports


def make_lines_df(spark, rows, layout):
    lines = [
        (n, "file", made_up.to_csv_line(row, layout)) for n, row in enumerate(rows)
    ]
    return create_small_dataframe(
        spark, lines, "line_id bigint, file_name string, line string"
    )


def test_label_reports_are_not_truncated(spark, caplog):
    facts = [made_up.fact(label=n % 130, trans_qty=n) for n in range(200)]
    exploration.fact_explore_job(
        spark, {"fact_lines": make_lines_df(spark, facts, FACTS)}
    )
    reports = parse_logged_reports(caplog)
    assert reports["Rows per label"] == [
        [str(n), "2" if n < 70 else "1"] for n in range(130)
    ]
    assert len(reports["Labels per cluster"]) == 200


def test_reports_all_rows_tied_at_threshold(spark, caplog):
    facts = [made_up.fact(trans_amt=amount) for amount in [9.5] * 7 + [1.5] * 30]
    detection.fact_outlier_job(
        spark, {"fact_lines": make_lines_df(spark, facts, FACTS)}, k=1, top_n=3
    )
    expected_row = made_up.to_csv_line(facts[0], FACTS, " ").split()
    assert parse_logged_reports(caplog) == {
        "Number of flagged rows": [["7"]],
        "Flagged rows": [expected_row] * 7,
    }


def test_flags_amount_whose_square_overflows(spark):
    facts = [made_up.fact(trans_amt=amount) for amount in [*range(99), 10**160]]
    tables = {"fact_lines": make_lines_df(spark, facts, FACTS)}
    (flagged,) = detection.fact_outlier_job(spark, tables, k=1, top_n=1).collect()
    assert (flagged.trans_amt, flagged.sq_dist) == pytest.approx((1e160, 99**2 / 100))


def test_connection_jobs_report_farthest_lines_and_sample_sizes(spark, caplog):
    rows = [made_up.make_connection(duration=n**2) for n in range(60)]
    tables = {"conn_lines": make_lines_df(spark, rows, CONNECTIONS)}
    detection.line_outlier_job(spark, tables, k=1)
    exploration.conn_projection_job(spark, tables, k=60, probability=1)
    reports = parse_logged_reports(caplog)
    assert reports["Ten farthest lines"] == [
        [made_up.to_csv_line(r, CONNECTIONS)] for r in rows[:49:-1]
    ]
    assert reports["Sampled rows per cluster"] == [[str(n), "1"] for n in range(60)]


def test_reports_work_without_logging_config_and_can_be_disabled(
    spark, capsys, caplog, monkeypatch
):
    monkeypatch.setattr(reporting.logger, "hasHandlers", lambda: False)
    reporting.report("Numbers", spark.range(10_001))
    assert capsys.readouterr().err.split()[-4:] == ["9999", "Numbers", "id", "10000"]
    with caplog.at_level(logging.WARNING, reporting.logger.name):
        reporting.report("Never computed", spark.sql("SELECT raise_error('computed')"))

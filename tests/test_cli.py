"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import farflung
from farflung import cli
from farflung.cli import build_parser, find_jobs
from farflung.sources.layouts import FACTS
from farflung.sources.tables import TextFiles
from farflung.streaming.ingest import stream_fact_line_ingest
from tests import made_up


@pytest.fixture
def files(tmp_path) -> Path:
    """Return a directory holding a synthetic transaction CSV with a header and one outlier amount."""
    facts = [made_up.fact(trans_qty=n % 2 * 100, trans_amt=n % 7) for n in range(400)]
    lines = [
        made_up.to_csv_line(row, FACTS, ";")
        for row in [*facts, made_up.fact(trans_amt=17.25)]
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "week.csv").write_text(
        "\n".join([";".join(FACTS.columns), *lines])
    )
    return tmp_path / "files"


def test_options_match_job_signature():
    arguments = "fact_entropy_sweep_job --tables data --ks 2 4 --inspect-k 4".split()
    options = vars(build_parser().parse_args(arguments))
    assert options.pop("job").__name__ == "fact_entropy_sweep_job"
    assert options == {
        "tables": "data",
        "output": None,
        "quiet": False,
        "ks": [2, 4],
        "inspect_k": 4,
    }


def test_every_job_is_listed_in_help_and_readme():
    readme = Path(farflung.__file__).parent.with_name("README.md").read_text()
    usage = build_parser().format_help()
    assert [
        name for name in find_jobs() if name not in usage or f"`{name}`" not in readme
    ] == []


def test_outlier_job_runs_without_package_installed_on_executors(files, tmp_path):
    repo_root = str(Path(farflung.__file__).parents[1])
    script = f"import sys; sys.path.append({repo_root!r}); from farflung.cli import main; main()"
    options = [
        "--lines",
        files,
        "--k",
        "2",
        "--top-n",
        "1",
        "--output",
        tmp_path / "flagged",
    ]
    command = [sys.executable, "-c", script, "fact_outlier_job", *options]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=600
    )

    assert result.returncode == 0, result.stderr
    assert "Number of flagged rows" in result.stdout
    assert "17.25" in result.stdout
    assert pq.read_table(tmp_path / "flagged")["trans_amt"].to_pylist() == [17.25]


def test_inferred_outlier_job_reads_custom_schema_and_prints_untruncated(
    spark, tmp_path, capsys, monkeypatch
):
    note = "a made-up remark that is far too long to fit into forty characters"
    lines = [f"{n % 3}|{note}|{'xy'[n % 2]}|{n}.5" for n in range(300)] + [
        "cut|short",
        "1||x|",
    ]
    (tmp_path / "any.txt").write_text("\n".join(lines))
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    layout_args = [
        "--names",
        "n",
        "a.note",
        "kind",
        "size",
        "--separator",
        "|",
        "--categorical",
        "kind",
    ]
    cli.main(
        [
            "inferred_outlier_job",
            "--lines",
            str(tmp_path),
            *layout_args,
            "--k",
            "2",
            "--top-n",
            "300",
        ]
    )

    header, *rows = capsys.readouterr().out.splitlines()
    assert header.split()[:5] == ["n", "a.note", "kind", "size", "cluster"]
    assert [note in row for row in rows] == [True] * 300


def test_text_files_can_be_streamed(spark, files):
    audit_df = stream_fact_line_ingest(spark, TextFiles(str(files)))
    assert audit_df.collect() == [("week.csv", 401, 1, 20001, 20241021, 20241021)]

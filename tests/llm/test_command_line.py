"""Tests for running the corpus jobs from the command line."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import farflung
from farflung.cli import find_jobs
from farflung.llm import queries

RUNNER_SCRIPT = """
import runpy, sys
home, tables, *jobs = sys.argv[1:]
sys.path.append(home)
for job in jobs:
    sys.argv[1:] = [job, "--tables", tables, "--output", job]
    runpy.run_module("farflung.llm", run_name="__main__")
"""


def test_all_jobs_run_when_executors_cannot_import_package(datasets, tmp_path):
    project_root = Path(farflung.__file__).parents[1]
    jobs = list(find_jobs([queries]))
    command = [
        sys.executable,
        "-c",
        RUNNER_SCRIPT,
        project_root,
        datasets["small"],
        *jobs,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=900
    )

    assert result.returncode == 0, result.stderr
    assert [pq.read_table(tmp_path / job).num_rows > 0 for job in jobs] == [True] * 10

"""Every job with an exact result must match its reference SQL query."""

import pytest

from farflung.cli import find_jobs
from tests.comparing import assert_same_rows, run_sql, get_reference_sql

JOBS_WITH_SQL = {
    name: job for name, job in find_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("dataset", ["small", "awkward", "single", "unusable", "empty"])
def test_job_matches_reference_sql(spark, datasets, dataset, name):
    job = JOBS_WITH_SQL[name]
    data_dir = datasets[dataset]
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, get_reference_sql(job)))

"""Jobs that fit, sample or estimate must handle input with no valid rows."""

import pytest

from farflung.cli import find_jobs
from tests.comparing import get_reference_sql

JOBS_WITHOUT_SQL = {
    name: job for name, job in find_jobs().items() if not get_reference_sql(job)
}
del JOBS_WITHOUT_SQL["apply_line_detector"]

# These two jobs report on the supplied centres, which exist regardless of input. All others return no rows.
EXPECTED_ROWS = {
    "fact_centre_set_silhouette": [("b", 0, None), ("live", 0, None)],
    "fact_kmeans_warm_start": [
        (2**33 + 1, [202443, 20241021, 500, 70, 14, 2, 9.5], 0, 1),
        (2**33 + 2, [202443, 20241021, 500, 70, 14, 1, 9.5], 0, 1),
    ],
}


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("dataset", ["unusable", "empty"])
def test_job_handles_empty_or_invalid_input(spark, datasets, dataset, name):
    assert sorted(
        map(tuple, JOBS_WITHOUT_SQL[name](spark, datasets[dataset]).collect())
    ) == EXPECTED_ROWS.get(name, [])

import os
from pathlib import Path

import pytest

from farflung.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with an unusual time zone and small Arrow batches, to catch reliance on either."""
    session = build_session(
        "farflung-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1500",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to folders for the two sample datasets and the synthetic ones."""
    builders = made_up.DATASETS.items()
    return _LazyDatasets(
        (name, made_up.write_tables(tmp_path_factory.mktemp(name), build()))
        for name, build in builders
    )


class _LazyDatasets(dict):
    """Resolve sample dataset paths under ``TEST_DATA_DIR`` only when a test requests them."""

    def __missing__(self, name: str) -> str:
        scale_factor = {"small": "sf0.001", "medium": "sf0.01"}[name]
        return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))

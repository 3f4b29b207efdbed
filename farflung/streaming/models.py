"""Models fitted on historical data during a stream's first run and persisted in its folder.

Later runs do not reread the history, so a stream's results always use the same scaling and
thresholds. To refit on updated history, start the stream in a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from farflung.operators.detector import Detector
from farflung.operators.models import CentreSet
from farflung.operators.outliers import Rule
from farflung.plans.inputs import HistoricalBaseline
from farflung.sources.tables import Tables
from farflung.streaming.running import StreamJob


def live_connection_centres(job: StreamJob, tables: Tables) -> CentreSet:
    """Return the live connection centres with standard deviations from historical connections."""
    return CentreSet.kept_in(
        job.models, lambda: HistoricalBaseline.of_connections(job.spark, tables).live
    )


def live_detector(
    job: StreamJob,
    load_baseline: Callable[[SparkSession, Tables], HistoricalBaseline],
    tables: Tables,
    rule: Rule,
) -> Detector:
    """Return the detector for the live centres. Raise ValueError if the persisted rule differs."""
    detector = Detector.kept_in(
        job.models, lambda: load_baseline(job.spark, tables).detector(rule)
    )
    if detector.rule != rule:
        raise ValueError(f"{job.folder} holds alerts by another rule: {detector.rule}")
    return detector

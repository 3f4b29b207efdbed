"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for very wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sketches for a few hundred clusters fit in memory, so avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Lines are partitioned by outcome on write; a single writer per task would require a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, taking the master and resources from ``conf`` or ``spark-submit``.

    Job results do not depend on these defaults, so any other session works as well.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return builder.getOrCreate()

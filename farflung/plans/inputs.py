"""Shared job inputs: raw text lines, and historical baselines with supplied cluster centres."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farflung.frames import repartition_if_small
from farflung.operators.detector import Detector
from farflung.operators.features import FeatureSpace
from farflung.operators.models import CentreSet, read_centre_sets
from farflung.operators.outliers import Rule
from farflung.plans.presets import CONN_ZSCORES, FACT_SCALED
from farflung.sources.layouts import CONNECTIONS, FACTS, Layout
from farflung.sources.lines import LOADED, classify_lines, infer_layout, parse_lines
from farflung.sources.sinks import write_table
from farflung.sources.tables import Tables, read_table
from farflung.workspace import new_job_path

LIVE_SET = "live"


def read_parsed_facts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse the well-formed lines of ``fact_lines`` into their eight typed fields."""
    return parse_lines(
        repartition_if_small(read_table(spark, tables, "fact_lines")), FACTS
    )


def read_parsed_connections(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse the well-formed lines of ``conn_lines`` into their 42 typed fields."""
    return parse_lines(
        repartition_if_small(read_table(spark, tables, "conn_lines")), CONNECTIONS
    )


def load_lines(
    lines: DataFrame, layout: Layout, folder: str, lenient: bool = False
) -> DataFrame:
    """Write the output of ``classify_lines`` to ``folder``/table and return the loaded rows."""
    stored = write_table(
        classify_lines(lines, layout, lenient), f"{folder}/table", ["outcome"]
    )
    return stored.filter(col("outcome") == LOADED).drop("outcome", "reject")


def load_with_inferred_schema(
    spark: SparkSession,
    tables: Tables,
    names: Sequence[str],
    separator: str,
    folder: str | None,
) -> tuple[DataFrame, Layout]:
    """Load ``conn_lines``, or the text files that override it, with an inferred schema."""
    lines = repartition_if_small(read_table(spark, tables, "conn_lines"))
    layout = infer_layout(lines, names, separator)
    return (
        load_lines(lines, layout, folder or new_job_path(spark, "load"), lenient=True),
        layout,
    )


@dataclass(frozen=True)
class HistoricalBaseline:
    """Historical rows, the feature scaling fitted on them, and the analyst-supplied centres."""

    rows: DataFrame
    space: FeatureSpace
    centres: DataFrame

    @classmethod
    def of_facts(cls, spark: SparkSession, tables: Tables) -> HistoricalBaseline:
        """Read ``trans_facts`` and ``fact_centres``; distances ignore constant features."""
        rows = read_table(spark, tables, "trans_facts")
        return cls(
            rows, FACT_SCALED.fit(rows), read_table(spark, tables, "fact_centres")
        )

    @classmethod
    def of_connections(cls, spark: SparkSession, tables: Tables) -> HistoricalBaseline:
        """Read ``net_connections`` and ``conn_centres``; constant features are used unscaled."""
        rows = read_table(spark, tables, "net_connections")
        return cls(
            rows, CONN_ZSCORES.fit(rows), read_table(spark, tables, "conn_centres")
        )

    @cached_property
    def sets(self) -> list[CentreSet]:
        """All centre sets, sorted by name in byte order."""
        return self._read_sets(self.centres)

    @cached_property
    def live(self) -> CentreSet:
        """The centre set currently in use."""
        return self._read_sets(self.centres.filter(col("set_name") == LIVE_SET))[0]

    def assigned(self) -> DataFrame:
        """Return the valid rows with their nearest live centre."""
        return self.live.assign(self.rows)

    def detector(self, rule: Rule) -> Detector:
        """Return a detector for the live centres, its threshold calibrated on this baseline."""
        return Detector.calibrate(self.live, rule, self.rows)

    def _read_sets(self, centres: DataFrame) -> list[CentreSet]:
        if not (centre_sets := read_centre_sets(centres, self.space)):
            raise ValueError(f"The table of centres has no set '{LIVE_SET}'.")
        return centre_sets

"""Jobs that load raw files into typed tables and upsert corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit

from farflung.frames import repartition_if_small
from farflung.functions.columns import array_literal, value_on_first_row, quoted
from farflung.operators.merged_table import ROWS_PER_RANGE, MergedTable
from farflung.operators.statistics import compute_moments, with_feature_names
from farflung.plans.inputs import (
    load_with_inferred_schema,
    load_lines,
    read_parsed_connections,
)
from farflung.plans.presets import CONN_RAW, FACT_RAW
from farflung.sources.layouts import CONNECTIONS, FACTS
from farflung.sources.lines import infer_types, reject_lines
from farflung.sources.tables import Tables, read_table
from farflung.workspace import new_job_path


def fact_csv_load(
    spark: SparkSession, tables: Tables, *, folder: str | None = None
) -> DataFrame:
    """Load transaction files into a typed table and quarantine malformed lines.

    Both outputs are written to ``folder``/table in one pass, partitioned by ``outcome``.
    Returns the loaded table: ``file_name`` and the eight fields of every well-formed line.
    """
    lines = repartition_if_small(read_table(spark, tables, "fact_lines"))
    loaded = load_lines(lines, FACTS, folder or new_job_path(spark, "fact-load"))
    return loaded.select("file_name", *FACTS.columns)


def conn_csv_load(
    spark: SparkSession, tables: Tables, *, folder: str | None = None
) -> DataFrame:
    """Load capture files into a typed table and quarantine malformed lines.

    Both outputs are written to ``folder``/table in one pass, partitioned by ``outcome``.
    Returns the loaded table: ``file_name`` and the 42 fields of every well-formed line.
    """
    lines = repartition_if_small(read_table(spark, tables, "conn_lines"))
    loaded = load_lines(lines, CONNECTIONS, folder or new_job_path(spark, "conn-load"))
    return loaded.select("file_name", *CONNECTIONS.columns)


def line_inferred_load_job(
    spark: SparkSession,
    tables: Tables,
    *,
    names: Sequence[str] = CONNECTIONS.columns,
    separator: str = ",",
    folder: str | None = None,
) -> DataFrame:
    """Load headerless delimited files with the given column ``names``, inferring the schema.

    Each column gets the narrowest type that fits all its values, and empty fields become null.
    Lines with the wrong field count are quarantined as in ``conn_csv_load``. The result groups each
    stored row's values by type; the first row also has the schema in ``layout``, as "name type".
    """
    loaded, layout = load_with_inferred_schema(spark, tables, names, separator, folder)

    def build_typed_array(*types: str) -> Column:
        columns = (
            quoted(name) for name, sql_type in layout.types.items() if sql_type in types
        )
        return array(*columns).cast(f"array<{types[-1]}>")

    schema_fields = array_literal(
        [" ".join(field) for field in layout.types.items()], "array<string>"
    )
    return loaded.select(
        "line_id",
        build_typed_array("int", "bigint").alias("int_values"),
        build_typed_array("double").alias("double_values"),
        build_typed_array("string").alias("string_values"),
        value_on_first_row(loaded, "line_id", schema_fields).alias("layout"),
    )


def line_rejects(spark: SparkSession, tables: Tables) -> DataFrame:
    """List malformed lines and rejection reasons from both raw sources for suppliers to correct."""
    facts, connections = (
        reject_lines(read_table(spark, tables, name), layout).select(
            lit(name).alias("source_table"),
            "line_id",
            "file_name",
            "n_fields",
            "reason",
            "bad_position",
        )
        for name, layout in (("fact_lines", FACTS), ("conn_lines", CONNECTIONS))
    )
    return facts.union(connections)


def line_type_inference(spark: SparkSession, tables: Tables) -> DataFrame:
    """Infer the type of each field in the capture files and count its values by type."""
    return infer_types(
        repartition_if_small(read_table(spark, tables, "conn_lines")),
        len(CONNECTIONS.columns),
    )


def fact_type_inference(spark: SparkSession, tables: Tables) -> DataFrame:
    """Infer the type of each field in the transaction files and count its values by type."""
    lines = repartition_if_small(read_table(spark, tables, "fact_lines"))
    return infer_types(lines, len(FACTS.columns), FACTS.separators)


def line_numeric_vectors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each well-formed connection line into a label and a vector of 38 numeric features."""
    features = CONN_RAW.numbers().alias("features")
    return read_parsed_connections(spark, tables).select("line_id", "label", features)


def fact_merge_and_rescale(
    spark: SparkSession,
    tables: Tables,
    *,
    rows_per_range: int = ROWS_PER_RANGE,
    folder: str | None = None,
) -> DataFrame:
    """Upsert new and corrected transactions into the history and refresh the scaling statistics.

    The highest revision replaces the entire record. The first call writes a merged copy of the
    history to ``folder``, range-partitioned by ``fact_id``. Later calls rewrite only the ranges
    with newer records in the feed, so a rerun writes nothing. Returns each feature's mean and
    sample standard deviation over the valid merged records.
    """
    table = MergedTable(spark, folder or new_job_path(spark, "fact-merge"), "fact_id")
    feed = read_table(spark, tables, "fact_feed")
    if table.exists():
        table.merge(feed)
    else:
        table.create(read_table(spark, tables, "trans_facts"), feed, rows_per_range)

    merged = table.read()
    statistics = compute_moments(FACT_RAW.usable(merged), FACT_RAW.numbers())
    return with_feature_names(statistics, FACTS.features).select(
        "feature",
        merged.agg(count("*")).scalar().alias("n_records"),
        col("n_rows").alias("n_usable"),
        "mean",
        "std_sample",
    )

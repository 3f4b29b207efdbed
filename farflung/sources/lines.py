"""Strict parsing of headerless, delimited text.

A line is *well-formed* if it has exactly the fields of its layout, none empty, and every numeric
field is a plain number that fits its type: an optional minus sign and ASCII digits, plus an
optional dot and more digits for doubles. Nothing is trimmed, unquoted or repaired. Spark's CSV
reader is too permissive for this: it accepts ``NaN``, ``1e3`` and ``+1`` as numbers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    replace,
    size,
    spark_partition_id,
    split,
    struct,
    url_decode,
    when,
    zip_with,
)

from farflung.frames import broadcast_if_small
from farflung.functions.columns import array_literal, quoted
from farflung.sources.layouts import Layout
from farflung.workspace import materialize

# Field types for schema inference, from narrowest to widest.
FIELD_KINDS = ("empty", "int", "bigint", "double", "string")

LOADED, REJECTED = "loaded", "rejected"

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# Digit counts are limited so that a matching number cannot overflow its type.
_BOUNDED_NUMBER_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,308}+(?:\.[0-9]++)?+",
}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame of ``line_id``, ``file_name`` and ``line``.

    Lines are numbered from 0 across files in path order, regardless of how Spark splits them.
    This requires one scan to count the lines in each split.
    """
    # Pin the setting so that later scans get the same splits even if the cluster is resized.
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    split_keys = ["file_path", "file_block_start", "task"]
    lines_df = with_file_name(
        spark.read.text(path),
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("place"),
    )
    counts_df = lines_df.groupBy(split_keys).agg(
        count("*").alias("n"), F.min("place").alias("first")
    )
    start_id = F.sum("n").over(Window.orderBy(split_keys)) - col("n")
    offsets_df = materialize(
        counts_df.select(*split_keys, (start_id - col("first")).alias("shift"))
    )
    offset = coalesce(
        "shift", raise_error(f"The split settings changed while reading {path}.")
    )
    joined_df = lines_df.join(broadcast_if_small(offsets_df), split_keys, "left")
    return joined_df.select(
        (col("place") + offset).alias("line_id"), "file_name", "line"
    )


def with_file_name(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``file_name``, ``line`` and ``extra_cols`` from a batch or streaming text source."""
    # Spark returns a URI-encoded name. Escape literal plus signs so they do not decode to spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return text_df.select(
        file_name.alias("file_name"), col("value").alias("line"), *extra_cols
    )


def parse_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the well-formed lines with their fields added as typed columns."""
    # The explode blocks predicate pushdown, which would repeat the split or cast unchecked fields.
    fields = explode(array(_fields(layout))).alias("_fields")
    valid_df = lines_df.filter(is_well_formed(layout)).select("*", fields)
    return valid_df.selectExpr(*map(quoted, lines_df.columns), *_cast_fields(layout))


def reject_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the malformed lines with ``n_fields``, ``reason`` and ``bad_position`` added.

    The reason is ``field_count``, or else the error in the first invalid field: ``empty_field`` or
    ``bad_number``. ``bad_position`` is the 1-based position of that field.
    """
    rejected_df = lines_df.filter(~is_well_formed(layout)).withColumn(
        "_fault", _fault(layout)
    )
    return rejected_df.select(*map(quoted, lines_df.columns), "_fault.*")


def classify_lines(
    lines_df: DataFrame, layout: Layout, lenient: bool = False
) -> DataFrame:
    """Combine ``parse_lines`` and ``reject_lines`` in one pass, adding each line's ``outcome``.

    A ``loaded`` row has typed fields; a ``rejected`` row has a ``reject`` struct with the raw line
    and error details instead. If ``lenient``, only the field count is validated and empty fields
    become null, which suits a layout from ``infer_layout``.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "line"]
    if conflicts := {name.lower() for name in layout.columns} & {
        *passthrough_cols,
        "outcome",
        "reject",
    }:
        raise ValueError(f"A field cannot be called {conflicts.pop()}.")
    is_valid = (
        size(_fields(layout)) == len(layout.columns)
        if lenient
        else is_well_formed(layout)
    )
    fields = explode(array(when(is_valid, _fields(layout)))).alias("_fields")
    is_rejected = col("_fields").isNull()
    return lines_df.select("*", fields).select(
        *map(quoted, passthrough_cols),
        *map(expr, _cast_fields(layout, "nullif({}, '')" if lenient else "{}")),
        when(is_rejected, _fault(layout).withField("line", col("line"))).alias(
            "reject"
        ),
        when(is_rejected, REJECTED).otherwise(LOADED).alias("outcome"),
    )


def is_well_formed(layout: Layout) -> Column:
    """Return a boolean column indicating whether ``line`` is well-formed.

    A regex fast path accepts nearly all lines; only the rest are validated field by field.
    """
    line_patterns = []
    for separator in map(re.escape, layout.separators):
        string_pattern = f"[^{re.escape(layout.separators)}]++"
        line_patterns.append(
            separator.join(
                _BOUNDED_NUMBER_PATTERNS.get(t, string_pattern)
                for t in layout.types.values()
            )
        )
    is_match = col("line").rlike(rf"\A(?:{'|'.join(line_patterns)})\z")
    return coalesce(
        is_match | array_min(_validate_fields(_fields(layout), layout)), lit(False)
    )


def infer_types(lines_df: DataFrame, n_fields: int, separators: str = ",") -> DataFrame:
    """Count values by type at each field position, for lines with exactly ``n_fields`` fields.

    ``inferred_type`` is the widest observed type, or ``string`` if all values are empty.
    """
    fields_df = lines_df.select(
        explode(array(_split_line(separators))).alias("_fields")
    )
    type_counts_df = (
        fields_df.filter(size("_fields") == n_fields)
        .select(posexplode("_fields"))
        .groupBy(
            (col("pos") + 1).alias("field_position"),
            _infer_field_kind(col("col")).alias("kind"),
        )
        .count()
    )
    pivoted_df = type_counts_df.groupBy("field_position").agg(
        *(
            expr(f"sum(if(kind = '{kind}', count, 0)) AS n_{kind}")
            for kind in FIELD_KINDS
        )
    )
    observed_types = [
        when(col(f"n_{kind}") > 0, kind) for kind in reversed(FIELD_KINDS[1:])
    ]
    return pivoted_df.withColumn(
        "inferred_type", coalesce(*observed_types, lit("string"))
    )


def infer_layout(
    lines_df: DataFrame, names: Sequence[str], separator: str = ","
) -> Layout:
    """Build a layout for the fields in ``names``, inferring their types from all lines."""
    if len(separator) != 1 or len({name.lower() for name in names}) != len(names):
        raise ValueError("The separator must be one character, and no name may repeat.")
    types_df = infer_types(lines_df, len(names), separator).select(
        "field_position", "inferred_type"
    )
    types = dict(types_df.collect())
    return Layout(
        {name: types.get(n, "string") for n, name in enumerate(names, 1)}, separator
    )


def _cast_fields(layout: Layout, field_template: str = "{}") -> list[str]:
    return [
        f"cast({field_template.format(f'get(_fields, {position})')} AS {sql_type}) AS {quoted(name)}"
        for position, (name, sql_type) in enumerate(layout.types.items())
    ]


def _fault(layout: Layout) -> Column:
    """Build a malformed line's error struct: ``n_fields``, ``reason`` and ``bad_position``."""
    fields = _fields(layout)
    has_all_fields = size(fields) == len(layout.columns)
    first_invalid_pos = array_position(_validate_fields(fields, layout), False).cast(
        "int"
    )
    reason = (
        when(~has_all_fields, "field_count")
        .when(get(fields, first_invalid_pos - 1) == "", "empty_field")
        .otherwise("bad_number")
    )
    position = when(has_all_fields, first_invalid_pos).alias("bad_position")
    return struct(size(fields).alias("n_fields"), reason.alias("reason"), position)


def _fields(layout: Layout) -> Column:
    return _split_line(layout.separators)


def _split_line(separators: str) -> Column:
    fields = split("line", re.escape(separators[0]))
    if len(separators) == 1:
        return fields
    return when(col("line").contains(separators[0]), fields).otherwise(
        _split_line(separators[1:])
    )


def _infer_field_kind(field: Column) -> Column:
    """Return the narrowest type in ``FIELD_KINDS`` that can hold ``field``."""
    integer_kind = (
        when(field.try_cast("int").isNotNull(), "int")
        .when(field.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    return (
        when(field == "", "empty")
        .when(field.rlike(_INTEGER_PATTERN), integer_kind)
        .when(field.rlike(_DECIMAL_PATTERN), "double")
        .otherwise("string")
    )


def _validate_fields(fields: Column, layout: Layout) -> Column:
    """Return whether each field is valid for its type; missing or extra fields are invalid."""

    def is_valid_field(field: Column, sql_type: Column) -> Column:
        return (
            when(field.isNull() | sql_type.isNull() | (field == ""), False)
            .when(sql_type == "string", True)
            .when(~field.rlike(_DECIMAL_PATTERN), False)
            .when(sql_type == "double", F.abs(field.try_cast("double")) < float("inf"))
            .when(sql_type == "bigint", field.try_cast("bigint").isNotNull())
            .otherwise(field.try_cast("int").isNotNull())
        )

    return zip_with(
        fields,
        array_literal(list(layout.types.values()), "array<string>"),
        is_valid_field,
    )

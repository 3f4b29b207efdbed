"""Categorical encoding. Matching is sensitive to case, whitespace and Unicode normalization."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, row_number

from farflung.frames import collect_bounded
from farflung.functions.columns import array_literal, quoted
from farflung.operators.counting import count_rows

# Each value adds a dimension to every vector, so high-cardinality columns such as ids are rejected.
MAX_CATEGORY_VALUES = 100_000


class Encoding(StrEnum):
    """One-hot encoding strategy: which categories get an indicator, and in what order."""

    DROP_LAST = "drop_last"
    """Order by descending frequency, break ties by byte order, and drop the last category."""
    FULL = "full"
    """Keep all categories, in byte order."""


def unpivot_categories(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``column_name`` and non-null ``value`` rows, retaining ``keep``."""
    unpivoted_df = rows.unpivot(
        list(keep), list(map(quoted, columns)), "column_name", "value"
    )
    return unpivoted_df.filter(col("value").isNotNull())


def index_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's values and assign zero-based indexes, independent of row order.

    ``frequency_index`` orders by descending count, then byte order; ``value_index`` by byte order.
    Only the distinct values are sorted.
    """
    counts_df = count_rows(unpivot_categories(rows, columns), "column_name", "value")
    window = Window.partitionBy("column_name")
    return counts_df.withColumns(
        {
            "frequency_index": row_number().over(
                window.orderBy(desc("n_rows"), "value")
            )
            - 1,
            "value_index": row_number().over(window.orderBy("value")) - 1,
        }
    )


def count_values(
    rows: DataFrame, columns: Sequence[str], encoding: Encoding
) -> dict[str, dict[str, int]]:
    """Return the row count of each encoded category per column, in encoding order."""
    if not columns:
        return {}
    indexed_df = index_categories(rows, columns)
    category_rows = collect_bounded(indexed_df, "category values", MAX_CATEGORY_VALUES)
    drop_last = encoding == Encoding.DROP_LAST
    counts: dict[str, dict[str, int]] = {name: {} for name in columns}
    for row in sorted(
        category_rows, key=itemgetter("frequency_index" if drop_last else "value_index")
    ):
        counts[row.column_name][row.value] = row.n_rows
    if drop_last:
        return {
            name: dict(list(value_counts.items())[:-1])
            for name, value_counts in counts.items()
        }
    return counts


def vocabulary_index(vocabulary: Sequence[str], column: str) -> Column:
    """Return the one-based index of the column's value in ``vocabulary``, or 0 if not found."""
    values = array_literal(vocabulary, "array<string>")
    return array_position(values, col(quoted(column))).cast("int")


def one_hot(column: str, vocabulary: Sequence[str]) -> Column:
    """One-hot encode ``column`` as an array over ``vocabulary``. Null input returns null."""
    index = vocabulary_index(vocabulary, column)
    size = len(vocabulary)
    # Slicing a single literal with a 1 in the middle avoids generating code for each category.
    template = array_literal([0.0] * size + [1.0] + [0.0] * size)
    return F.slice(template, size + 2 - index, size)

"""Helpers for inspecting shuffles in an executed query plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def count_shuffles(column: str, executed_df: DataFrame) -> int:
    """Count the shuffles that include ``column`` in the final plan of ``executed_df``."""
    with redirect_stdout(io.StringIO()) as stdout:
        executed_df.explain("formatted")
    plan = stdout.getvalue()
    exchange_ids = re.findall(
        r"\bExchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    inputs = dict(re.findall(r"\((\d+)\) Exchange\nInput.*?: (.*)", plan))
    return sum(
        bool(re.search(rf"\b{column}#", inputs[node_id])) for node_id in exchange_ids
    )

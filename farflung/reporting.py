"""Diagnostic tables that a job logs in addition to returning its result.

Reports go to the ``farflung.report`` logger, or to stderr if logging is not configured. Set that
logger's level above INFO to disable them and skip their computation.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame

_ROWS_PER_PAGE = 10_000

logger = logging.getLogger("farflung.report")
if logger.level == logging.NOTSET:
    logger.setLevel(logging.INFO)


def report(title: str, df: DataFrame) -> None:
    """Log all rows of ``df`` under ``title``."""
    if logger.isEnabledFor(logging.INFO):
        for page in pages(df):
            if logger.hasHandlers():
                logger.info("%s\n%s\n", title, page)
            else:
                print(title, page, "", sep="\n", file=sys.stderr)


def pages(df: DataFrame) -> Iterator[str]:
    """Format ``df`` as pages of aligned, untruncated text, fetching one partition at a time."""
    batches = batched(df.toLocalIterator(), _ROWS_PER_PAGE)
    page = next(batches, ())
    while page is not None:
        lines = [df.columns, *([str(value) for value in row] for row in page)]
        widths = [max(map(len, column)) for column in zip(*lines)]
        yield "\n".join(
            "  ".join(map(str.ljust, line, widths)).rstrip() for line in lines
        )
        page = next(batches, None)

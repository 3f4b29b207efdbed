"""Feature specs, k-means settings and outlier rules shared across jobs."""

from __future__ import annotations

from dataclasses import replace

from farflung.operators.categories import Encoding
from farflung.operators.features import FeatureSpec, Scaling
from farflung.operators.kmeans import KMeans
from farflung.operators.outliers import Rule
from farflung.sources.layouts import CONNECTIONS, FACTS

# Transactions: all seven features are treated as numeric, including codes and dates.
FACT_RAW = FeatureSpec(FACTS.features)
FACT_SCALED = FeatureSpec(FACTS.features, Scaling.UNIT_DEVIATION)

# Connections: the 38 numeric columns only.
CONN_RAW = FeatureSpec(CONNECTIONS.numeric)
CONN_SCALED = FeatureSpec(CONNECTIONS.numeric, Scaling.UNIT_DEVIATION)
CONN_ZSCORES = FeatureSpec(CONNECTIONS.numeric, Scaling.ZSCORE)
# Numeric columns, then one-hot encoded categorical columns, each without its least frequent value.
CONN_ENCODED = FeatureSpec(
    CONNECTIONS.numeric + CONNECTIONS.categorical,
    Scaling.UNIT_DEVIATION,
    CONNECTIONS.categorical,
    Encoding.DROP_LAST,
)
# All features, with categorical columns one-hot encoded in place and no values dropped.
CONN_FULL = FeatureSpec(
    CONNECTIONS.features, Scaling.NONE, CONNECTIONS.categorical, Encoding.FULL
)
CONN_FULL_ZSCORES = replace(CONN_FULL, scaling=Scaling.ZSCORE)

DEFAULT_FIT = KMeans()
LONG_FIT = KMeans(max_iterations=40, tolerance=1e-5)
TIGHT_FIT = KMeans(tolerance=1e-6)
MULTI_START_FIT = replace(TIGHT_FIT, starts=10)

TOP_N = 100

CENTRES_COLUMN = "centres array<array<double>>"


def inclusive_threshold_rule(top_n: int = TOP_N) -> Rule:
    """Return a rule that flags rows at or above the ``top_n``-th largest squared distance.

    Ties are included, so at least ``top_n`` rows are flagged.
    """
    return Rule("sq_dist", inclusive=True, top_n=top_n)


def exclusive_threshold_rule(top_n: int = TOP_N) -> Rule:
    """Return a rule that flags rows strictly above the ``top_n``-th largest distance.

    Fewer than ``top_n`` historical rows are flagged.
    """
    return Rule("dist", inclusive=False, top_n=top_n)

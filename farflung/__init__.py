"""Detect outliers in large tables by distance from their K-means cluster centres."""

from farflung.operators.categories import Encoding
from farflung.operators.detector import Detector
from farflung.operators.features import FeatureSpace, FeatureSpec, Scaling
from farflung.operators.kmeans import KMeans
from farflung.operators.models import CentreSet, ClusterModel
from farflung.operators.outliers import Rule, flag_farthest
from farflung.operators.sweeps import cost_sweep
from farflung.sources.layouts import Layout
from farflung.sources.lines import (
    infer_layout,
    parse_lines,
    read_text_lines,
    reject_lines,
)

__all__ = [
    "CentreSet",
    "ClusterModel",
    "Detector",
    "Encoding",
    "FeatureSpace",
    "FeatureSpec",
    "KMeans",
    "Layout",
    "Rule",
    "Scaling",
    "cost_sweep",
    "flag_farthest",
    "infer_layout",
    "parse_lines",
    "read_text_lines",
    "reject_lines",
]

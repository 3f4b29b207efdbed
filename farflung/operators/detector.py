"""An outlier detector that is calibrated once and scores new data without refitting."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farflung.operators.models import CentreSet, ClusterModel
from farflung.operators.outliers import Rule
from farflung.operators.points import CachedPoints
from farflung.sources.sinks import Saveable


@dataclass(frozen=True)
class Detector(Saveable):
    """A clustering model, an outlier rule and a threshold calibrated on historical data."""

    model: ClusterModel | CentreSet
    rule: Rule
    threshold: float | None

    @classmethod
    def calibrate(
        cls,
        model: ClusterModel | CentreSet,
        rule: Rule,
        history: DataFrame | CachedPoints,
    ) -> Detector:
        """Compute the threshold from ``history``; it stays fixed during later scoring.

        ``history`` is a DataFrame or cached points already in the model's feature space.
        """
        if isinstance(history, CachedPoints):
            farthest_points = history.farthest(model.centres, rule.top_n)
            return cls(model, rule, rule.find_threshold(farthest_points))
        return cls(model, rule, rule.find_threshold(model.assign(history)))

    def score(self, df: DataFrame, keep_unusable: bool = False) -> DataFrame:
        """Assign batch or streaming rows to clusters and add ``threshold`` and ``is_outlier``."""
        threshold = lit(self.threshold).cast("double")
        outlier_columns = {
            "threshold": threshold,
            "is_outlier": self.rule.flags(threshold),
        }
        return self.model.assign(df, keep_unusable).withColumns(outlier_columns)

    def outliers(self, df: DataFrame) -> DataFrame:
        """Score ``df`` and return only the outliers."""
        return self.score(df).filter("is_outlier").drop("is_outlier")

    def to_dict(self) -> dict[str, Any]:
        return {
            "model": self.model.to_dict(),
            "rule": asdict(self.rule),
            "threshold": self.threshold,
        }

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Detector:
        model_cls = CentreSet if "ids" in data["model"] else ClusterModel
        return cls(
            model_cls.from_dict(data["model"]), Rule(**data["rule"]), data["threshold"]
        )

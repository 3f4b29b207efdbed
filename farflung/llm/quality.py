"""A text quality classifier trained on trusted high-quality texts and unlabelled web text.

No negative labels are needed. The model estimates the fraction of high-quality texts in the corpus
and treats the part of the corpus that the trusted texts do not explain as low quality.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from farflung.llm import pu_learning
from farflung.llm.pu_learning import sigmoid
from farflung.llm.row_blocks import as_matrix, row_blocks
from farflung.llm.text_features import N_WORD_BUCKETS, text_features
from farflung.llm.texts import map_texts, null_to_empty
from farflung.sources.sinks import Saveable
from farflung.workspace import materialize

MIN_EXAMPLES, MAX_EXAMPLES = 8, 20_000

_SCORE_BINS = 1000
_MIN_DEVIATION = 0.02
_HASH, _FEATURES = "_text_hash", "_text_features"


class StoredFeatures(NamedTuple):
    """Precomputed features: ``rows`` has the key, hash and features of each text in ``source``."""

    source: DataFrame
    rows: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, key: str, text: str) -> StoredFeatures:
        """Compute text hashes and features in one pass and materialize them to shared storage."""
        features_df = docs.select(
            key, _text_hash(text).alias(_HASH), _extract_features(text).alias(_FEATURES)
        )
        return cls(docs.select(key, text), materialize(features_df))

    def stand_for(self, docs: DataFrame, key: str, text: str) -> bool:
        """Check whether the keys and texts of ``docs`` use the source's plan and input files."""
        requested_df = docs.select(key, text)
        return (
            requested_df.columns == self.source.columns
            and requested_df.sameSemantics(self.source)
            and set(requested_df.inputFiles()) == set(self.source.inputFiles())
        )


@dataclass(frozen=True, eq=False)
class QualityModel(Saveable):
    """A linear model over word frequencies and text statistics standardised on the trusted texts.

    ``prior`` is the estimated high-quality fraction of the distinct texts in the training corpus.
    ``stored`` holds the corpus features computed by ``fit_by_keys`` and is not saved with the model.
    Where supported, ``text=None`` means the input has ``StoredFeatures`` rows instead of raw texts.
    """

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    prior: float = 1.0
    stored: StoredFeatures | None = field(default=None, repr=False)

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        corpus: DataFrame,
        text: str | None = "text",
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Fit by minimising non-negative positive-unlabelled risk, reading only column ``text``.

        The prior and weights are fitted on every distinct text in ``corpus`` and at most
        ``max_examples`` distinct trusted texts, sampled by hash so that partitioning does not
        affect the sample. Duplicate texts count once. With fewer than ``MIN_EXAMPLES`` trusted
        texts or an empty corpus, every score is 0.5.
        """
        fallback_model = cls(np.zeros(1), np.ones(1), np.zeros(1))
        positive = _sample_features(trusted, text, max_examples)
        if len(positive) < MIN_EXAMPLES:
            return fallback_model
        text_stats = positive[:, :-N_WORD_BUCKETS]
        mean = text_stats.mean(axis=0)
        deviation = np.maximum(text_stats.std(axis=0), _MIN_DEVIATION)
        build_design = partial(_build_design_matrix, mean=mean, deviation=deviation)
        positive = build_design(positive)

        with row_blocks(_distinct_features(corpus, text), build_design) as unlabelled:
            if not unlabelled.n_rows:
                return fallback_model
            # Hold out half of the trusted texts so that overfitting cannot inflate their scores.
            half_weights, full_weights = pu_learning.fit_selection_model(
                [positive[::2], positive], unlabelled
            )
            histogram_fn = partial(_score_histogram, half_weights)
            prior = pu_learning.estimate_prior(
                histogram_fn(positive[1::2]), unlabelled.total(histogram_fn)
            )
            weights = pu_learning.fit_non_negative_risk(
                positive, unlabelled, prior, full_weights
            )
        return cls(mean, deviation, weights, prior)

    @classmethod
    def fit_by_keys(
        cls,
        corpus: DataFrame,
        trusted_keys: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Run ``fit`` with the ``corpus`` rows whose ``key`` is in ``trusted_keys`` as positives.

        The texts are read once and never shuffled. One key per sampled text is broadcast.
        """
        stored = StoredFeatures.of(corpus, key, text)
        hashed_df = stored.rows.select(col(key).alias("key"), _hash_to_uniform(None))
        hashed_df = hashed_df.join(
            trusted_keys.select(col(key).alias("key")), "key", "left_semi"
        )
        deduplicated_df = (
            hashed_df.groupBy("draw").agg(F.min("key").alias("key")).orderBy("draw")
        )
        sampled_keys = materialize(
            deduplicated_df.limit(max_examples).select(col("key").alias(key))
        )
        trusted = stored.rows.join(broadcast(sampled_keys), key, "left_semi")
        return replace(cls.fit(trusted, stored.rows, None, max_examples), stored=stored)

    def score(self, text: str | None = "text") -> Column:
        """Score each full text from 0 to 1, where higher is better. Null is scored as empty."""
        mean = self.mean
        deviation = self.deviation
        weights = self.weights.astype(float)

        def score_batch(features: np.ndarray) -> pa.Array:
            design = _build_design_matrix(features.astype(float), mean, deviation)
            return pa.array(sigmoid((design * weights).sum(axis=1)))

        return _map_features(text, score_batch, "double")

    def classify(
        self, docs: DataFrame, text: str = "text", key: str | None = None
    ) -> DataFrame:
        """Add or replace the columns ``score`` and ``predicted`` (1 if score >= 0.5, else 0).

        All rows are kept, empty input gives empty output, and identical texts get identical scores.
        If ``key`` is given, all other input columns are dropped. In that case, the corpus passed to
        ``fit_by_keys`` is scored from the features stored at fit time, without rereading its texts.
        """
        if key and self.stored and self.stored.stand_for(docs, key, text):
            docs, score = self.stored.rows, self.score(None)
        else:
            score = self.score(text)
        scored_df = docs.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )
        return scored_df.select(key, "score", "predicted") if key else scored_df

    def keep_good(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Filter to the rows that ``classify`` predicts as high quality, leaving them unchanged."""
        return docs.filter(self.score(text) >= 0.5)

    def to_dict(self) -> dict[str, Any]:
        return {
            name: np.asarray(value).tolist()
            for name, value in self.__getstate__().items()
        }

    @classmethod
    def from_dict(cls, state: Mapping[str, Any]) -> Self:
        return cls(
            *(np.array(state[n]) for n in ("mean", "deviation", "weights")),
            state["prior"],
        )

    def __getstate__(self) -> dict[str, Any]:
        """Exclude the stored features, which are tied to a single Spark session."""
        return {name: value for name, value in vars(self).items() if name != "stored"}


def _build_design_matrix(
    features: np.ndarray, mean: np.ndarray, deviation: np.ndarray
) -> np.ndarray:
    """Stack log-scaled signed and unsigned z-scores of text statistics, word features and ones."""
    z_scores = (features[:, :-N_WORD_BUCKETS] - mean) / deviation
    word_features = features[:, -N_WORD_BUCKETS:]
    intercept = np.ones((len(features), 1), features.dtype)
    return np.hstack(
        [
            np.arcsinh(z_scores / 3),
            np.log1p((z_scores / 3) ** 2),
            word_features,
            intercept,
        ]
    )


def _map_features(
    text: str | None, transform: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    if text is None:
        column, get_features = col(_FEATURES), lambda stored: as_matrix(
            stored.to_pylist()
        )
    else:
        column, get_features = null_to_empty(text), text_features
    return map_texts(
        column, partial(map, lambda chunk: transform(get_features(chunk))), return_type
    )


def _extract_features(text: str | None) -> Column:
    if text is None:
        return col(_FEATURES)
    return _map_features(
        text, lambda matrix: pa.array([r.tobytes() for r in matrix]), "binary"
    )


def _text_hash(text: str | None) -> Column:
    return col(_HASH) if text is None else xxhash64(null_to_empty(text))


def _sample_features(df: DataFrame, text: str | None, limit: int) -> np.ndarray:
    """Collect the features of a deterministic sample of at most ``limit`` distinct texts."""
    lowest_hashes = (
        df.select(_hash_to_uniform(text)).distinct().orderBy("draw").limit(limit)
    )
    sampled_df = df.filter(
        _hash_to_uniform(text) <= lowest_hashes.agg(F.max("draw")).first()[0]
    )
    features_df = sampled_df.select(
        _hash_to_uniform(text), _extract_features(text).alias("features")
    ).distinct()
    collected = (
        features_df.orderBy("draw").limit(limit).toArrow()["features"].to_pylist()
    )
    return as_matrix(collected) if collected else np.empty((0, 0), np.float32)


def _hash_to_uniform(text: str | None) -> Column:
    """Hash each text to a uniform ``draw`` in [0, 1); duplicate texts get the same value."""
    return (shiftrightunsigned(_text_hash(text), 11) / float(1 << 53)).alias("draw")


def _distinct_features(df: DataFrame, text: str | None) -> DataFrame:
    """Return a hash ``key`` and ``features`` per distinct text; only these columns are shuffled."""
    return df.select(
        _text_hash(text).alias("key"), _extract_features(text).alias("features")
    ).distinct()


def _score_histogram(weights: np.ndarray, design: np.ndarray) -> np.ndarray:
    """Count the rows of ``design`` in each score bin."""
    bins = (sigmoid(design @ weights) * _SCORE_BINS).astype(int)
    return np.bincount(bins, minlength=_SCORE_BINS + 1)

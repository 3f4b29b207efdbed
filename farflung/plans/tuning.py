"""Clustering tuning jobs: random restarts, sampled fits, k selection and resumable sweeps."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    unix_date,
)

from farflung.frames import collect_bounded, create_small_dataframe
from farflung.functions.columns import utc_day
from farflung.operators.detector import Detector
from farflung.operators.kmeans import DEFAULT_SEED
from farflung.operators.models import ClusterModel
from farflung.operators.outliers import flag_farthest
from farflung.operators.points import packed_points
from farflung.operators.quality import weighted_entropy
from farflung.operators.sampling import in_sample
from farflung.operators.sweeps import (
    choose_elbow_index,
    resume_sweep,
    cost_sweep,
    count_hits,
    count_labels,
    fit_sweep,
    fits_to_dataframe,
    load_sweep,
)
from farflung.plans.attacks import NORMAL, attack_name
from farflung.plans.presets import (
    CENTRES_COLUMN,
    CONN_ZSCORES,
    FACT_SCALED,
    LONG_FIT,
    TIGHT_FIT,
    TOP_N,
    inclusive_threshold_rule,
    exclusive_threshold_rule,
)
from farflung.reporting import report
from farflung.sources.layouts import WRONG_BOOKING
from farflung.sources.sinks import write_table
from farflung.sources.tables import Tables, read_table
from farflung.workspace import new_job_path, scratch_folder

# Candidate k values for the detector: 2 as a baseline, the others around its default of 240.
DETECTOR_KS = (2, 224, 230, 235, 238, 240, 245, 248, 250, 260, 280, 320)

# Each day has its own scaling, so days cannot share scans. Concurrent days use idle executors.
_DAYS_AT_ONCE = 3

# Days are numbered from the epoch. Historical rows get a sentinel that sorts before any real day.
_EPOCH = date(1970, 1, 1)
_HISTORY_DAY = -(1 << 31)


def conn_best_of_restarts(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 100,
    starts: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster standardised connections with random restarts and mark the lowest-cost fit."""
    connections_df = read_table(spark, tables, "net_connections")
    settings = [TIGHT_FIT.with_k(k, seed + start) for start in range(starts)]
    results = cost_sweep(connections_df, CONN_ZSCORES.fit(connections_df), settings)
    best_stats = min(
        (stats for _, stats in results), key=lambda stats: stats.cost, default=None
    )
    scores = (
        (start_no, stats.n_rows, stats.cost, stats is best_stats, fit.centres.tolist())
        for start_no, (fit, stats) in enumerate(results, 1)
    )
    schema = (
        f"start_no int, n_rows bigint, cost double, is_best boolean, {CENTRES_COLUMN}"
    )
    return create_small_dataframe(spark, scores, schema)


def fact_sample_fit_full_score(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 240,
    probability: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster a random sample of the transactions and evaluate the centres on the full dataset.

    The difference between ``sample_cost`` and ``cost`` is the quality lost by sampling. Falls back
    to fitting all rows if the sample is empty.
    """
    facts_df = FACT_SCALED.usable(read_table(spark, tables, "trans_facts"))
    space = FACT_SCALED.fit(facts_df)
    settings = [LONG_FIT.with_k(k, seed)]
    sample_df = facts_df.filter(in_sample("fact_id", probability, seed))
    scores = []
    for fit, stats in cost_sweep(sample_df, space, settings) or cost_sweep(
        facts_df, space, settings
    ):
        cost = (
            ClusterModel(space, fit.centres)
            .assign(facts_df)
            .agg(avg("sq_dist"))
            .first()[0]
        )
        scores.append(
            (space.n_rows, stats.n_rows, stats.cost, cost, fit.centres.tolist())
        )
    schema = f"n_rows bigint, n_fitted bigint, sample_cost double, cost double, {CENTRES_COLUMN}"
    return create_small_dataframe(spark, scores, schema)


def fact_sweep_resume(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(100, 401, 20),
    fits_per_run: int = 8,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Sweep k in runs of ``fits_per_run`` fits, checkpointing each completed fit to ``folder``.

    Fits that share scans finish at about the same time, so small runs limit the work lost to an
    interruption. Rerunning with the same folder computes only the missing fits, and fails if the
    input rows or the seed have changed. ``run_no`` identifies the run that produced each fit.
    """
    folder = folder or new_job_path(spark, "fact-sweep")
    facts_df = read_table(spark, tables, "trans_facts")
    resume_sweep(
        facts_df,
        FACT_SCALED.fit(facts_df),
        LONG_FIT.sweep(ks, seed),
        folder,
        fits_per_run,
    )
    sweep_df = load_sweep(spark, folder).filter(col("k").isin(list(ks)))
    return sweep_df.select("k", "run_no", "n_rows", "cost", "centres")


def fact_outlier_hits_by_k(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = DETECTOR_KS,
    top_n: int = TOP_N,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count how many of the ``n_wrong`` known wrong bookings are flagged for each k."""
    facts_df = FACT_SCALED.usable(read_table(spark, tables, "trans_facts"))
    space = FACT_SCALED.fit(facts_df)
    fits = fit_sweep(facts_df, space, LONG_FIT.sweep(ks, seed))
    hits_df = count_hits(facts_df, space, fits, top_n, _is_wrong_booking())
    n_wrong = (
        facts_df.filter(_is_wrong_booking()).agg(count("*")).scalar().alias("n_wrong")
    )
    results_df = hits_df.join(fits_to_dataframe(spark, fits), "model")
    return results_df.select(
        "k", "threshold", "n_flagged", "n_hits", n_wrong, "centres"
    )


def fact_choose_k_and_detect(
    spark: SparkSession,
    tables: Tables,
    *,
    ks: Sequence[int] = range(40, 401, 40),
    top_n: int = TOP_N,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select k automatically from a sweep and flag outlier transactions with that model.

    The selected k is the joint elbow of three curves: cost, label entropy, and wrong bookings among
    the flagged rows. Each flagged row includes the selected ``k`` and the supporting ``curves``.
    """
    facts_df = read_table(spark, tables, "trans_facts")
    space = FACT_SCALED.fit(facts_df)
    rule = inclusive_threshold_rule(top_n)
    results = cost_sweep(facts_df, space, LONG_FIT.sweep(ks, seed))
    fits = [fit for fit, _ in results]
    entropy_df = weighted_entropy(count_labels(facts_df, space, fits, "label"))
    entropy_by_model = dict(entropy_df.select("model", "entropy").collect())
    hits_df = count_hits(facts_df, space, fits, top_n, _is_wrong_booking())
    hits_by_model = dict(hits_df.select("model", "n_hits").collect())
    curves = [
        (
            fit.settings.k,
            stats.cost,
            entropy_by_model.get(model_id, 0.0),
            hits_by_model[model_id],
        )
        for model_id, (fit, stats) in enumerate(results)
    ]
    curves_df = create_small_dataframe(
        spark, curves, "k int, cost double, entropy double, n_hits bigint"
    )
    report("Scores per cluster count", curves_df)

    model, k = ClusterModel.empty(space), None
    if curves:
        k_values, costs, entropies, hit_counts = zip(*curves)
        best_fit = fits[
            choose_elbow_index(k_values, [costs, entropies, [-n for n in hit_counts]])
        ]
        model = ClusterModel(space, best_fit.centres)
        k = best_fit.settings.k
    return flag_farthest(model.assign(facts_df).drop("dist"), rule).rows.select(
        "*",
        lit(k).cast("int").alias("k"),
        curves_df.agg(sort_array(collect_list(struct("*")))).scalar().alias("curves"),
    )


def conn_daily_refit_backtest_job(
    spark: SparkSession,
    tables: Tables,
    *,
    k: int = 150,
    top_n: int = TOP_N,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest nightly retraining and count the attacks each day's detector would have flagged.

    For each UTC day in the feed, the scaling, centres and threshold are refitted on the historical
    connections plus those sent on earlier days. Days without training data are skipped.
    """
    history_df = CONN_ZSCORES.usable(read_table(spark, tables, "net_connections"))
    feature_cols = CONN_ZSCORES.columns
    feed_df = CONN_ZSCORES.usable(read_table(spark, tables, "conn_feed")).select(
        "conn_id",
        *feature_cols,
        (attack_name() != NORMAL).alias("is_attack"),
        utc_day("sent_at").alias("sent_day"),
    )

    def backtest_day(day: date) -> tuple | None:
        cutoff = max(
            (day_no for day_no in spaces if day_no < (day - _EPOCH).days), default=None
        )
        if cutoff is None:
            return None
        space = spaces[cutoff]
        with raw_points.rescaled(space.offsets, space.factors, cutoff) as train_points:
            model = ClusterModel.of_points(
                space, train_points, TIGHT_FIT.with_k(k, seed)
            )
            detector = Detector.calibrate(
                model, exclusive_threshold_rule(top_n), train_points
            )
        predicates = ("true", "is_attack", "is_outlier", "is_attack AND is_outlier")
        scored_df = detector.score(staged_df.filter(col("sent_day") == day))
        counts = scored_df.agg(
            *(count_if(expr(predicate)) for predicate in predicates)
        ).first()
        return day, space.n_rows, *counts, detector.threshold, model.centres.tolist()

    with scratch_folder(spark, "backtest") as folder, ThreadPoolExecutor(
        _DAYS_AT_ONCE
    ) as pool:
        staged_df = write_table(feed_df.distinct(), f"{folder}/feed", ["sent_day"])
        days = collect_bounded(staged_df.select("sent_day").distinct(), "days")
        combined_df = history_df.select(
            *feature_cols, lit(_HISTORY_DAY).alias("day_no")
        ).union(staged_df.select(*feature_cols, unix_date("sent_day")))
        spaces, results = CONN_ZSCORES.fit_growing(combined_df, "day_no"), []
        if days:
            # This scaling only determines which rows are stored together; each day applies its own.
            full_space = spaces[max(spaces)]
            with packed_points(
                combined_df, full_space.raw_vectors(), "day_no", full_space.n_rows
            ) as raw_points:
                results = list(
                    filter(None, pool.map(backtest_day, sorted(day for (day,) in days)))
                )
    return create_small_dataframe(
        spark,
        results,
        "sent_day date, n_train bigint, n_rows bigint, n_attacks bigint, n_flagged bigint, "
        f"n_hits bigint, threshold double, {CENTRES_COLUMN}",
    )


def _is_wrong_booking() -> Column:
    return col("label") == WRONG_BOOKING

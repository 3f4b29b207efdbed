"""DuckDB reference queries for the transaction scoring jobs with exact results."""

from farflung.plans.common_sql import FACT_SCORING_CTES, format_each
from farflung.sources.layouts import FACTS

FACT_NEAREST_CENTRE = (
    f"WITH {FACT_SCORING_CTES} SELECT fact_id, centre_id, sq_dist FROM live"
)

FACT_CLUSTER_PROFILES = f"""
    WITH {FACT_SCORING_CTES}
    SELECT centre_id, count(fact_id) AS n_rows, count(*) FILTER (label = 0) AS n_wrong,
           if(n_rows > 0, [{format_each("avg(live.{0})", FACTS.features)}], NULL) AS mean_features,
           avg(sq_dist) AS mean_sq_dist, max(sq_dist) AS max_sq_dist
    FROM fact_centres c LEFT JOIN live USING (centre_id)
    WHERE c.set_name = 'live'
    GROUP BY centre_id"""

FACT_CENTRE_SET_COSTS = f"""
    WITH {FACT_SCORING_CTES}
    SELECT c.set_name, count(DISTINCT c.centre_id)::INT AS k,
           count(DISTINCT s.centre_id)::INT AS n_used, count(fact_id) AS n_rows,
           avg(sq_dist) AS cost, avg(dist) AS mean_dist
    FROM fact_centres c LEFT JOIN fact_scores s ON s.centre_id = c.centre_id
    GROUP BY c.set_name"""

FACT_OUTLIERS_GIVEN_CENTRES = f"""
    WITH {FACT_SCORING_CTES}
    SELECT fact_id, {format_each("{0}", FACTS.columns)}, centre_id, sq_dist, threshold,
           rank() OVER (ORDER BY sq_dist DESC)::INT AS dist_rank
    FROM live, limits WHERE sq_dist >= threshold"""

_FEATURE_SHARE = """
    SELECT fact_id, '{0}' AS feature, centre_id, r.{0}::DOUBLE AS row_value, c.{0} AS centre_value,
           (r.{0} - c.{0}) ** 2 / v.{0} / nullif(sq_dist, 0) AS share
    FROM flagged r JOIN fact_centres c USING (centre_id), fact_variances v"""

FACT_OUTLIER_EXPLANATIONS = f"""
    WITH {FACT_SCORING_CTES},
    flagged AS MATERIALIZED (FROM live, limits WHERE sq_dist >= threshold)
    SELECT * FROM ({format_each(_FEATURE_SHARE, FACTS.features, " UNION ALL ")}) WHERE share >= 0.1"""

FACT_OUTLIERS_PER_CLUSTER = f"""
    WITH {FACT_SCORING_CTES},
    clusters AS (
        SELECT centre_id, count(*) AS cluster_rows,
               list(sq_dist ORDER BY sq_dist DESC)[ceil(count(*) / 1000)::BIGINT] AS threshold
        FROM live GROUP BY centre_id)
    SELECT fact_id, centre_id, sq_dist, threshold, cluster_rows
    FROM live JOIN clusters USING (centre_id) WHERE sq_dist >= threshold"""

FACT_DETECTOR_AGREEMENT = f"""
    WITH {FACT_SCORING_CTES}
    SELECT fact_id, label, list(set_name ORDER BY set_name) AS set_names, count(*)::INT AS n_sets,
           n_sets = (SELECT count(DISTINCT set_name) FROM fact_centres) AS flagged_by_all
    FROM (FROM fact_scores QUALIFY rank() OVER (PARTITION BY set_name ORDER BY sq_dist DESC) <= 100)
    GROUP BY fact_id, label"""

FACT_DETECTOR_PRECISION_RECALL = f"""
    WITH {FACT_SCORING_CTES},
    ranked AS (SELECT label, sq_dist, rank() OVER (ORDER BY sq_dist DESC) AS place FROM live)
    SELECT top_n, min(sq_dist) AS threshold, count(*) AS n_flagged,
           count(*) FILTER (label = 0) AS n_hits, n_hits / n_flagged AS "precision",
           n_hits / nullif((SELECT count(*) FROM live WHERE label = 0), 0) AS recall
    FROM (VALUES (10), (100), (1000), (10000)) levels (top_n) JOIN ranked ON place <= top_n
    GROUP BY top_n"""

FACT_FEED_SCORES = f"""
    WITH {FACT_SCORING_CTES}
    SELECT fact_id, latest.revision, centre_id, sq_dist, sq_dist >= threshold AS is_outlier
    FROM latest LEFT JOIN feed USING (fact_id), limits"""

SHOP_WEEK_OUTLIER_SUMMARY = f"""
    WITH {FACT_SCORING_CTES}
    SELECT shop_cd, wk_id, count(*) AS n_rows, count(*) FILTER (sq_dist >= threshold) AS n_flagged,
           coalesce(sum(abs(trans_amt)) FILTER (sq_dist >= threshold), 0) AS flagged_amt,
           avg(sq_dist) AS mean_sq_dist, max(sq_dist) AS max_sq_dist
    FROM live, limits GROUP BY shop_cd, wk_id"""

_PRESENT_SQ_DIST = format_each(
    "coalesce((r.{0} - c.{0}) ** 2 / v.{0}, 0)", FACTS.features, " + "
)
_FINITE_FEATURES = format_each(
    "if(isfinite({0}::DOUBLE), {0}::DOUBLE, NULL) AS {0}", FACTS.features
)
_MISSING_FEATURE_NAMES = format_each(
    "if({0} IS NULL, ['{0}'], [])", FACTS.features, " || "
)

FACT_INCOMPLETE_ROW_SCORES = f"""
    WITH {FACT_SCORING_CTES},
    gaps AS (
        SELECT fact_id, {_FINITE_FEATURES}
        FROM trans_facts ANTI JOIN fact_rows USING (fact_id)),
    matches AS (
        SELECT fact_id, centre_id, {_PRESENT_SQ_DIST} AS sq_dist,
               [{format_each("coalesce(r.{0}, c.{0})", FACTS.features)}] AS filled_features
        FROM gaps r, fact_centres c, fact_variances v
        WHERE set_name = 'live' AND coalesce({format_each("r.{0}", FACTS.features)}) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY sq_dist, centre_id) = 1)
    SELECT fact_id, {_MISSING_FEATURE_NAMES} AS missing_features, centre_id, sq_dist, filled_features,
           sq_dist >= (FROM limits) AS is_outlier
    FROM gaps LEFT JOIN matches USING (fact_id)"""

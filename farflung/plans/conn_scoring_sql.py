"""DuckDB reference queries for the exact connection scoring jobs."""

from farflung.plans.common_sql import (
    ATTACK_NAME_EXPR,
    ATTACK_CATEGORY_EXPR,
    CONN_SCORING_CTES,
    format_each,
)
from farflung.sources.layouts import CONNECTIONS

CONN_CLUSTER_LABEL_COUNTS = f"""
    WITH {CONN_SCORING_CTES}
    SELECT centre_id, label, count(*) AS n_rows,
           row_number() OVER (
               PARTITION BY centre_id ORDER BY n_rows DESC, label NULLS LAST)::INT AS count_rank,
           row_number() OVER (PARTITION BY centre_id ORDER BY label NULLS LAST)::INT AS label_rank
    FROM live GROUP BY centre_id, label"""

_ENTROPY_CTES = """
    shares AS (
        SELECT set_name, centre_id, label, count(*) AS n,
               n / sum(n) OVER (PARTITION BY centre_id) AS p
        FROM conn_scores WHERE label NOT NULL GROUP BY set_name, centre_id, label),
    entropies AS (
        SELECT set_name, centre_id, sum(n)::BIGINT AS n_rows, list(label ORDER BY label) AS labels,
               list(n ORDER BY label) AS label_counts, 0 - sum(p * ln(p)) AS entropy
        FROM shares GROUP BY set_name, centre_id)"""

CONN_CLUSTER_ENTROPY = f"""
    WITH {CONN_SCORING_CTES}, {_ENTROPY_CTES}
    SELECT * EXCLUDE set_name FROM entropies WHERE set_name = 'live'"""

CONN_CENTRE_SET_ENTROPY = f"""
    WITH {CONN_SCORING_CTES}, {_ENTROPY_CTES}
    SELECT set_name, count(*)::INT AS k, coalesce(sum(e.n_rows), 0)::BIGINT AS n_rows,
           sum(e.n_rows * e.entropy) / sum(e.n_rows) AS entropy
    FROM conn_centres LEFT JOIN entropies e USING (set_name, centre_id)
    GROUP BY set_name"""

CONN_CLUSTER_EXEMPLARS = f"""
    WITH {CONN_SCORING_CTES}
    SELECT centre_id,
           row_number() OVER (PARTITION BY centre_id ORDER BY dist, conn_id)::INT AS exemplar_rank,
           conn_id, service, label, dist
    FROM live QUALIFY exemplar_rank <= 5"""

CONN_OUTLIERS_GIVEN_CENTRES = f"""
    WITH {CONN_SCORING_CTES}
    SELECT conn_id, protocol_type, service, flag, label, centre_id, dist, threshold
    FROM live, limits WHERE dist > threshold"""

_FEATURE_SHARE = """
    SELECT conn_id, '{0}' AS feature, centre_id, r.{0}::DOUBLE AS row_value, c.{0} AS centre_value,
           (r.{0} - c.{0}) ** 2 / v.{0} / sq_dist AS share
    FROM flagged r JOIN conn_centres c USING (centre_id), conn_variances v"""

CONN_OUTLIER_EXPLANATIONS = f"""
    WITH {CONN_SCORING_CTES},
    flagged AS MATERIALIZED (FROM live, limits WHERE dist > threshold)
    SELECT * FROM ({format_each(_FEATURE_SHARE, CONNECTIONS.numeric, " UNION ALL ")}) WHERE share >= 0.1"""

CONN_DISTANCE_AUC = f"""
    WITH {CONN_SCORING_CTES},
    counts AS (SELECT {ATTACK_NAME_EXPR} AS attack, dist, count(*) AS n FROM live GROUP BY ALL),
    pairs AS (
        SELECT a.attack, sum(a.n * b.n * (sign(a.dist - b.dist) + 1) / 2) / sum(a.n * b.n) AS auc
        FROM counts a, counts b WHERE a.attack <> 'normal' AND b.attack = 'normal'
        GROUP BY a.attack)
    SELECT attack, sum(n)::BIGINT AS n_rows, auc
    FROM counts LEFT JOIN pairs USING (attack) WHERE attack <> 'normal'
    GROUP BY attack, auc"""

CONN_FEED_DETECTION_BY_CATEGORY = f"""
    WITH {CONN_SCORING_CTES}
    SELECT category, count(*) AS n_rows, count(*) FILTER (flagged) AS n_flagged,
           n_flagged / n_rows AS flagged_share
    FROM (SELECT {ATTACK_CATEGORY_EXPR} AS category, dist > threshold AS flagged FROM feed, limits)
    GROUP BY category"""

CONN_FEED_LABEL_CONFUSION = f"""
    WITH {CONN_SCORING_CTES},
    names AS (
        SELECT centre_id, label AS predicted_label FROM live WHERE label NOT NULL
        GROUP BY centre_id, label
        QUALIFY row_number() OVER (PARTITION BY centre_id ORDER BY count(*) DESC, label) = 1)
    SELECT label, predicted_label, count(*) AS n_rows
    FROM feed LEFT JOIN names USING (centre_id) GROUP BY label, predicted_label"""

CONN_FEED_CLUSTER_DRIFT = f"""
    WITH {CONN_SCORING_CTES},
    seen AS (SELECT *, make_timestamp(epoch_us(seen_at))::DATE AS seen_day FROM feed),
    days AS (
        SELECT seen_day, count(*) AS n_rows, avg(dist) AS mean_dist
        FROM seen WHERE seen_day NOT NULL GROUP BY seen_day),
    daily AS (SELECT seen_day, centre_id, count(*) AS n FROM seen GROUP BY ALL),
    usual AS (
        SELECT centre_id, count(*) / (SELECT count(*) FROM live) AS share
        FROM live GROUP BY centre_id)
    SELECT seen_day, n_rows, mean_dist,
           sum(abs(coalesce(n, 0) / n_rows - coalesce(share, 0))) / 2 AS drift
    FROM days CROSS JOIN conn_centres
    LEFT JOIN daily USING (seen_day, centre_id) LEFT JOIN usual USING (centre_id)
    GROUP BY seen_day, n_rows, mean_dist"""

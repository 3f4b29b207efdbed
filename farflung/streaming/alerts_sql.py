"""DuckDB reference queries for the alert streams' output after processing the entire feed."""

from farflung.plans.common_sql import CONN_SCORING_CTES, FACT_SCORING_CTES

STREAM_CONN_ALERTS = f"""
    WITH {CONN_SCORING_CTES}
    SELECT conn_id, seen_at, service, centre_id, dist, threshold
    FROM feed, limits WHERE dist > threshold"""

STREAM_ALERT_BURSTS = f"""
    WITH gaps AS (
        SELECT *, epoch_us(seen_at) - lag(epoch_us(seen_at)) OVER (
            PARTITION BY service ORDER BY seen_at) AS gap
        FROM ({STREAM_CONN_ALERTS}) WHERE seen_at NOT NULL),
    bursts AS (
        SELECT *,
               count(*) FILTER (gap > 600e6) OVER (PARTITION BY service ORDER BY seen_at) AS burst
        FROM gaps)
    SELECT service, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS n_alerts,
           max(dist) AS max_dist
    FROM bursts GROUP BY service, burst"""

STREAM_TOP_OUTLIERS = f"""
    WITH {CONN_SCORING_CTES}
    SELECT row_number() OVER (ORDER BY dist DESC, conn_id)::INT AS dist_rank,
           conn_id, service, centre_id, dist
    FROM feed QUALIFY dist_rank <= 100"""

STREAM_FACT_ALERT_UPSERT = f"""
    WITH {FACT_SCORING_CTES}
    SELECT fact_id, revision, shop_cd, trans_amt, centre_id, sq_dist
    FROM feed, limits WHERE sq_dist >= threshold"""

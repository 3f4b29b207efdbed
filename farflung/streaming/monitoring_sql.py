"""DuckDB reference SQL for the monitoring streams' results after the whole feed is processed."""

from farflung.plans.common_sql import (
    CONN_SCORING_CTES,
    unpivot_categories_sql,
    format_each,
)
from farflung.sources.layouts import CONNECTIONS

STREAM_CLUSTER_HOURLY_STATS = f"""
    WITH {CONN_SCORING_CTES}
    SELECT to_timestamp(floor(epoch_us(seen_at) / 3600e6) * 3600) AS hour_start, centre_id,
           count(*) AS n_rows, avg(dist) AS mean_dist, max(dist) AS max_dist
    FROM feed WHERE seen_at NOT NULL GROUP BY hour_start, centre_id"""

_FEATURE_STATS = """
    SELECT '{0}' AS feature, count(*) AS n_rows, avg({0}) AS mean, stddev_pop({0}) AS std_pop,
           min({0})::DOUBLE AS min_value, max({0})::DOUBLE AS max_value
    FROM feed_rows HAVING count(*) > 0"""

STREAM_FEATURE_STATS = f"""
    WITH {CONN_SCORING_CTES} {format_each(_FEATURE_STATS, CONNECTIONS.numeric, " UNION ALL ")}"""

STREAM_NEW_CATEGORIES = f"""
    WITH arrived AS (SELECT DISTINCT * FROM conn_feed)
    SELECT column_name, value, count(*) AS n_rows,
           min(seen_at) AS first_seen, max(seen_at) AS last_seen
    FROM ({unpivot_categories_sql("arrived")})
    ANTI JOIN ({unpivot_categories_sql("net_connections")}) USING (column_name, value)
    GROUP BY column_name, value"""

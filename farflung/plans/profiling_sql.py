"""DuckDB reference queries for the profiling jobs with exact results."""

from farflung.plans.common_sql import (
    ATTACK_NAME_EXPR,
    ATTACK_CATEGORY_EXPR,
    CONN_SCORING_CTES,
    FACT_IS_USABLE,
    format_each,
)
from farflung.sources.layouts import CONNECTIONS

LABEL_COUNTS = """
    SELECT source_table, label, count(*) AS n_rows,
           n_rows / sum(n_rows) OVER (PARTITION BY source_table) AS share,
           row_number() OVER (
               PARTITION BY source_table ORDER BY n_rows DESC, label NULLS LAST)::INT AS count_rank
    FROM (SELECT 'trans_facts' AS source_table, label::VARCHAR AS label FROM trans_facts
          UNION ALL SELECT 'net_connections', label FROM net_connections)
    GROUP BY source_table, label"""

ATTACK_CATEGORY_ROLLUP = f"""
    SELECT category, count(*) AS n_rows, count(DISTINCT {ATTACK_NAME_EXPR}) AS n_labels,
           n_rows / (SELECT count(*) FROM net_connections) AS share
    FROM (SELECT label, {ATTACK_CATEGORY_EXPR} AS category FROM net_connections)
    GROUP BY category"""

_COLUMN_STATS = """
    SELECT '{0}' AS feature,
           (SELECT count(*) FROM net_connections WHERE isfinite({0}::DOUBLE) IS NOT true) AS n_bad,
           count(*) AS n_rows, sum(x) AS total, sum(x * x) AS sum_squares, avg(x) AS mean,
           stddev_pop(x) AS std_pop, stddev_samp(x) AS std_sample,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {0}::DOUBLE AS x FROM conn_rows)"""

CONN_COLUMN_STATS = f"WITH {CONN_SCORING_CTES} {format_each(_COLUMN_STATS, CONNECTIONS.numeric, ' UNION ALL ')}"

FACT_SUGGESTED_K = f"""
    SELECT wk_id, count(*) AS n_rows, round(sqrt(n_rows / 2))::INT AS k
    FROM trans_facts WHERE {FACT_IS_USABLE}
    GROUP BY ROLLUP (wk_id) HAVING n_rows > 0"""

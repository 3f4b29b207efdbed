"""DuckDB reference SQL for the ingest stream's result after all lines are processed."""

from farflung.plans.common_sql import LINE_PARSING_CTES

STREAM_FACT_LINE_INGEST = f"""
    WITH {LINE_PARSING_CTES}
    SELECT file_name, count(wk_id) AS n_loaded, count(*) - n_loaded AS n_rejected,
           coalesce(sum(trans_qty), 0)::BIGINT AS total_qty,
           min(trans_dt) AS min_trans_dt, max(trans_dt) AS max_trans_dt
    FROM (FROM fact_parsed UNION ALL BY NAME SELECT file_name FROM fact_checked WHERE NOT good)
    GROUP BY file_name"""

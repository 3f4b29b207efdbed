"""DuckDB reference queries for the loading jobs."""

from farflung.plans.common_sql import (
    FACT_IS_USABLE,
    FACT_SCORING_CTES,
    LINE_PARSING_CTES,
    format_each,
)
from farflung.sources.layouts import CONNECTIONS, FACTS

FACT_CSV_LOAD = f"WITH {LINE_PARSING_CTES} SELECT * EXCLUDE line_id FROM fact_parsed"

CONN_CSV_LOAD = f"WITH {LINE_PARSING_CTES} SELECT * EXCLUDE line_id FROM conn_parsed"

LINE_REJECTS = f"""
    WITH {LINE_PARSING_CTES}
    SELECT source_table, line_id, file_name, len(fields)::INT AS n_fields,
           CASE WHEN NOT complete THEN 'field_count' WHEN fields[bad] = '' THEN 'empty_field'
                ELSE 'bad_number' END AS reason,
           if(complete, bad, NULL)::INT AS bad_position
    FROM (SELECT 'fact_lines' AS source_table, * FROM fact_checked
          UNION ALL SELECT 'conn_lines', * FROM conn_checked)
    WHERE NOT good"""


def _type_inference_sql(source_cte: str) -> str:
    return rf"""
    WITH {LINE_PARSING_CTES},
    kinds AS (
        SELECT field_position, CASE
            WHEN field = '' THEN 0
            WHEN NOT regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') THEN 4
            WHEN contains(field, '.') OR TRY_CAST(field AS BIGINT) IS NULL THEN 3
            WHEN TRY_CAST(field AS INT) IS NULL THEN 2
            ELSE 1 END AS kind
        FROM (SELECT unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS field_position
              FROM {source_cte} WHERE complete))
    SELECT field_position, count(*) FILTER (kind = 0) AS n_empty,
           count(*) FILTER (kind = 1) AS n_int, count(*) FILTER (kind = 2) AS n_bigint,
           count(*) FILTER (kind = 3) AS n_double, count(*) FILTER (kind = 4) AS n_string,
           ['string', 'int', 'bigint', 'double', 'string'][max(kind) + 1] AS inferred_type
    FROM kinds GROUP BY field_position"""


LINE_TYPE_INFERENCE = _type_inference_sql("conn_checked")

FACT_TYPE_INFERENCE = _type_inference_sql("fact_checked")

_VALUES_BY_TYPE = (
    "[nullif(fields[i], '') FOR i IN range(1, len(fields) + 1) IF types[i] LIKE '%{0}']"
)

LINE_INFERRED_LOAD_JOB = f"""
    WITH {LINE_PARSING_CTES},
    inferred AS (
        SELECT list(inferred_type ORDER BY field_position) AS types,
               {list(CONNECTIONS.columns)} AS names
        FROM ({LINE_TYPE_INFERENCE}))
    SELECT line_id, {_VALUES_BY_TYPE.format("int")}::BIGINT[] AS int_values,
           {_VALUES_BY_TYPE.format("double")}::DOUBLE[] AS double_values,
           {_VALUES_BY_TYPE.format("string")} AS string_values,
           if(line_id = min(line_id) OVER (),
              [names[i] || ' ' || types[i] FOR i IN range(1, len(names) + 1)], NULL) AS layout
    FROM conn_checked, inferred WHERE complete"""

LINE_NUMERIC_VECTORS = f"""
    WITH {LINE_PARSING_CTES}
    SELECT line_id, label, [{format_each("{0}::DOUBLE", CONNECTIONS.numeric)}] AS features
    FROM conn_parsed"""

_MERGED_FEATURE_STATS = """
    SELECT '{0}' AS feature, (SELECT count(*) FROM merged) AS n_records, count(*) AS n_usable,
           avg({0}) AS mean, stddev_samp({0}) AS std_sample
    FROM usable"""

FACT_MERGE_AND_RESCALE = f"""
    WITH {FACT_SCORING_CTES},
    merged AS (
        SELECT * EXCLUDE (revision, sent_at) FROM latest
        UNION ALL BY NAME FROM trans_facts WHERE fact_id NOT IN (SELECT fact_id FROM latest)),
    usable AS (FROM merged WHERE {FACT_IS_USABLE})
    {format_each(_MERGED_FEATURE_STATS, FACTS.features, " UNION ALL ")}"""

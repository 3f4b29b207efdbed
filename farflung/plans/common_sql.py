"""Common table expressions shared by the jobs' DuckDB reference queries.

The queries define each job's expected output by brute force, comparing every row with every
centre. They are suitable for test tables only and share no logic with the jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from farflung.sources.layouts import CONNECTIONS, FACTS, Layout


def format_each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def _validated_lines_sql(table: str, layout: Layout, separator: str) -> str:
    """Build a query that splits each line into ``fields`` and validates them against ``layout``.

    ``bad`` is the position of the first invalid field, and ``good`` is true for valid lines.
    """
    patterns = {
        "int": "-?[0-9]+",
        "bigint": "-?[0-9]+",
        "double": r"-?[0-9]+(\.[0-9]+)?",
    }
    checks = [
        (
            f"fields[{position}] <> ''"
            if sql_type == "string"
            else f"""regexp_full_match(fields[{position}], '{patterns[sql_type]}')
            AND coalesce(isfinite(TRY_CAST(fields[{position}] AS {sql_type})::DOUBLE), false)"""
        )
        for position, sql_type in enumerate(layout.types.values(), 1)
    ]
    return f"""
        SELECT *, list_position([{", ".join(checks)}], false) AS bad,
               len(fields) = {len(checks)} AS complete, complete AND bad IS NULL AS good
        FROM (SELECT *, string_split(line, {separator}) AS fields FROM {table})"""


def _typed_fields_sql(layout: Layout) -> str:
    indexed_fields = enumerate(layout.types.items(), 1)
    return ", ".join(
        f"fields[{i}]::{sql_type} AS {name}" for i, (name, sql_type) in indexed_fields
    )


LINE_PARSING_CTES = f"""
    fact_checked AS ({_validated_lines_sql("fact_lines", FACTS, "if(contains(line, ';'), ';', ',')")}),
    conn_checked AS ({_validated_lines_sql("conn_lines", CONNECTIONS, "','")}),
    fact_parsed AS (SELECT line_id, file_name, {_typed_fields_sql(FACTS)} FROM fact_checked WHERE good),
    conn_parsed AS (
        SELECT line_id, file_name, {_typed_fields_sql(CONNECTIONS)} FROM conn_checked WHERE good)"""

FACT_IS_USABLE = format_each("isfinite({0}::DOUBLE)", FACTS.features, " AND ")
CONN_IS_USABLE = format_each("isfinite({0}::DOUBLE)", CONNECTIONS.numeric, " AND ")
CONN_IS_COMPLETE = f"""{CONN_IS_USABLE}
    AND {format_each("{0} IS NOT NULL", CONNECTIONS.categorical, " AND ")}"""

_FACT_VARIANCES = format_each(
    "if(min({0}) < max({0}), var_samp({0}), NULL) AS {0}", FACTS.features
)
_FACT_SQ_DIST = format_each(
    "coalesce((r.{0} - c.{0}) ** 2 / v.{0}, 0)", FACTS.features, " + "
)
_CONN_VARIANCES = format_each(
    "if(min({0}) < max({0}), var_pop({0}), 1) AS {0}", CONNECTIONS.numeric
)
_CONN_SQ_DIST = format_each("(r.{0} - c.{0}) ** 2 / v.{0}", CONNECTIONS.numeric, " + ")


def _nearest_centre_sql(table: str, prefix: str, sq_dist: str) -> str:
    """Build a query that assigns each row of ``table`` to its nearest centre in every centre set.

    The query returns no rows if the historical baseline is empty.
    """
    return f"""
        SELECT r.*, set_name, best.centre_id, best.sq_dist, sqrt(best.sq_dist) AS dist
        FROM {table} r JOIN (
            SELECT {prefix}_id, set_name,
                   min(struct_pack(sq_dist := {sq_dist}, centre_id := centre_id)) AS best
            FROM {table} r, {prefix}_centres c, {prefix}_variances v
            GROUP BY ALL
        ) USING ({prefix}_id)"""


FACT_SCORING_CTES = f"""
    fact_rows AS (SELECT * FROM trans_facts WHERE {FACT_IS_USABLE}),
    fact_variances AS (SELECT {_FACT_VARIANCES} FROM fact_rows HAVING count(*) > 0),
    fact_scores AS ({_nearest_centre_sql("fact_rows", "fact", _FACT_SQ_DIST)}),
    live AS (SELECT * FROM fact_scores WHERE set_name = 'live'),
    limits AS (
        SELECT min(sq_dist) AS threshold FROM (FROM live ORDER BY sq_dist DESC LIMIT 100)),
    latest AS (
        SELECT * FROM fact_feed
        QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY revision DESC) = 1),
    feed_rows AS (SELECT * FROM latest WHERE {FACT_IS_USABLE}),
    feed AS (FROM ({_nearest_centre_sql("feed_rows", "fact", _FACT_SQ_DIST)}) WHERE set_name = 'live')"""

CONN_SCORING_CTES = f"""
    conn_rows AS (SELECT * FROM net_connections WHERE {CONN_IS_USABLE}),
    conn_variances AS (SELECT {_CONN_VARIANCES} FROM conn_rows HAVING count(*) > 0),
    conn_scores AS ({_nearest_centre_sql("conn_rows", "conn", _CONN_SQ_DIST)}),
    live AS (SELECT * FROM conn_scores WHERE set_name = 'live'),
    limits AS (SELECT min(dist) AS threshold FROM (FROM live ORDER BY dist DESC LIMIT 100)),
    feed_rows AS (SELECT DISTINCT * FROM conn_feed WHERE {CONN_IS_USABLE}),
    feed AS (FROM ({_nearest_centre_sql("feed_rows", "conn", _CONN_SQ_DIST)}) WHERE set_name = 'live')"""

ATTACK_NAME_EXPR = "if(ends_with(label, '.'), label[:-2], label)"
ATTACK_CATEGORY_EXPR = f"""
    CASE WHEN label IS NULL THEN 'unlabelled' WHEN {ATTACK_NAME_EXPR} = 'normal' THEN 'normal'
    ELSE coalesce((SELECT category FROM attack_types WHERE attack = {ATTACK_NAME_EXPR}), 'unlisted') END"""


def unpivot_categories_sql(table: str) -> str:
    """Build a query that unpivots non-null categorical values into ``column_name`` and ``value``."""
    template = f"SELECT '{{0}}' AS column_name, {{0}} AS value, * FROM {table} WHERE {{0}} NOT NULL"
    return format_each(template, CONNECTIONS.categorical, " UNION ALL ")

"""DuckDB reference queries for the feature vector jobs with exact expected results."""

from farflung.plans.common_sql import (
    CONN_IS_COMPLETE,
    CONN_SCORING_CTES,
    FACT_SCORING_CTES,
    unpivot_categories_sql,
    format_each,
)
from farflung.sources.layouts import CONNECTIONS, FACTS

FACT_SCALED_VECTORS = f"""
    WITH {FACT_SCORING_CTES}
    SELECT fact_id, label, [{format_each("r.{0}::DOUBLE", FACTS.features)}] AS features,
           [{format_each("coalesce(r.{0} / sqrt(v.{0}), 0)", FACTS.features)}] AS scaled
    FROM fact_rows r, fact_variances v"""

CONN_ZSCORE_VECTORS = f"""
    WITH {CONN_SCORING_CTES},
    means AS (SELECT {format_each("avg({0}) AS {0}", CONNECTIONS.numeric)} FROM conn_rows)
    SELECT conn_id, label, [{format_each("(r.{0} - m.{0}) / sqrt(v.{0})", CONNECTIONS.numeric)}] AS zscores
    FROM conn_rows r, means m, conn_variances v"""

CONN_CATEGORY_INDEXES = f"""
    SELECT column_name, value, count(*) AS n_rows,
           row_number() OVER (
               PARTITION BY column_name ORDER BY n_rows DESC, value)::INT - 1 AS frequency_index,
           row_number() OVER (PARTITION BY column_name ORDER BY value)::INT - 1 AS value_index
    FROM ({unpivot_categories_sql("net_connections")})
    GROUP BY column_name, value"""

_FULL_VOCABULARY = "(SELECT list(DISTINCT {0} ORDER BY {0}) FROM fitted) AS {0}s"
_DROP_LAST_VOCABULARY = """(
    SELECT list({0} ORDER BY n DESC, {0})[:-2]
    FROM (SELECT {0}, count(*) AS n FROM fitted WHERE {0} NOT NULL GROUP BY {0})) AS {0}s"""
_ONE_HOT_TEMPLATE = "[({0} = known)::DOUBLE FOR known IN {0}s]"

_ONE_HOT_BLOCKS = format_each(_ONE_HOT_TEMPLATE, CONNECTIONS.categorical, " || ")
_INLINE_ONE_HOT_VECTOR = f"[duration::DOUBLE] || {_ONE_HOT_BLOCKS} || [{format_each('{0}::DOUBLE', CONNECTIONS.numeric[1:])}]"
_APPENDED_ONE_HOT_VECTOR = (
    f"[{format_each('{0}::DOUBLE', CONNECTIONS.numeric)}] || {_ONE_HOT_BLOCKS}"
)


def _encoding_ctes(vocabulary_template: str, vector_sql: str) -> str:
    """Build CTEs that encode complete connections, unnest them and compute per-feature stats."""
    return f"""
    fitted AS (FROM net_connections WHERE {CONN_IS_COMPLETE}),
    vocabularies AS (SELECT {format_each(vocabulary_template, CONNECTIONS.categorical)}),
    encoded AS (SELECT conn_id, label, {vector_sql} AS features FROM fitted, vocabularies),
    entries AS (
        SELECT conn_id, label, unnest(features) AS x, generate_subscripts(features, 1) AS place
        FROM encoded),
    places AS (
        SELECT place, avg(x) AS mean, stddev_pop(x) AS std_pop, stddev_samp(x) AS std_sample,
               min(x) < max(x) AS varies
        FROM entries GROUP BY place)"""


CONN_ONE_HOT_DROP_LAST = f"""
    WITH fitted AS (FROM net_connections),
    vocabularies AS (SELECT {format_each(_DROP_LAST_VOCABULARY, CONNECTIONS.categorical)})
    SELECT conn_id,
           {format_each("if({0} IS NULL, NULL, " + _ONE_HOT_TEMPLATE + ") AS {0}_vec", CONNECTIONS.categorical)}
    FROM fitted, vocabularies"""

CONN_ONE_HOT_FULL = f"WITH {_encoding_ctes(_FULL_VOCABULARY, _INLINE_ONE_HOT_VECTOR)} SELECT * FROM encoded"

CONN_FEATURE_TABLE = f"""
    WITH {_encoding_ctes(_DROP_LAST_VOCABULARY, _APPENDED_ONE_HOT_VECTOR)}
    SELECT conn_id, label, count(*)::INT AS n_features,
           coalesce(list(place::INT - 1 ORDER BY place) FILTER (stored), []) AS positions,
           coalesce(list(x / std_sample ORDER BY place) FILTER (stored), []) AS entries
    FROM (SELECT *, varies AND x <> 0 AS stored FROM entries JOIN places USING (place))
    GROUP BY conn_id, label"""

_N_UNSEEN = format_each(
    "(NOT list_contains({0}s, {0}))::INT", CONNECTIONS.categorical, " + "
)

CONN_FEED_FEATURES = f"""
    WITH {_encoding_ctes(_FULL_VOCABULARY, _INLINE_ONE_HOT_VECTOR)},
    arrived AS (
        SELECT conn_id, {_N_UNSEEN} AS n_unseen, {_INLINE_ONE_HOT_VECTOR} AS raw
        FROM (SELECT DISTINCT * FROM conn_feed WHERE {CONN_IS_COMPLETE}), vocabularies)
    SELECT conn_id, n_unseen, list((x - mean) / if(varies, std_pop, 1) ORDER BY place) AS features
    FROM (SELECT conn_id, n_unseen, unnest(raw) AS x, generate_subscripts(raw, 1) AS place
          FROM arrived)
    JOIN places USING (place)
    GROUP BY conn_id, n_unseen"""

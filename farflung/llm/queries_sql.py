"""Brute-force DuckDB SQL equivalents of the corpus jobs, suitable for small tables only."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_CASE_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

# Assumes each conversation is short enough to fit in a single part.
CHAT_TRANSCRIPTS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), pieces AS (
    SELECT *, sha256(concat_ws(':', length(role), role, text)) AS digest,
           '<|im_start|>' || role || chr(10) AS header, text || '<|im_end|>' || chr(10) AS body
    FROM turns
), placed AS (
    SELECT *, list(digest) OVER so_far AS said,
           (sum(length(header || body)) OVER so_far)::BIGINT AS stop
    FROM pieces
    WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, digest)
), wholes AS (
    SELECT conv_id, arg_max(said, stop) AS said,
           string_agg(header || body, '' ORDER BY stop) AS text,
           coalesce(list({'start': stop - length(body), 'end': stop} ORDER BY stop)
                    FILTER (role = 'assistant'), []) AS loss_spans
    FROM placed GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, 0::BIGINT AS part, len(said)::INTEGER AS n_turns,
       count(*) AS n_copies, text, loss_spans
FROM wholes ANTI JOIN (SELECT array_pop_back(said) AS said FROM placed) USING (said)
GROUP BY said, text, loss_spans
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT DISTINCT ON (doc_id) doc_id,
           regexp_extract_all({_LOWER_CASE_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL ORDER BY doc_id, sha256(coalesce(text, ''))
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, concat_ws(
            ' ', unnest(words[:greatest(len(words) - 1, 1)]), unnest(words[2:])
        ) AS pair
        FROM texts
    )
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM shingles AS one JOIN shingles AS other USING (pair)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(origin) AS component_id,
       doc_id = min(origin) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id
"""

_BENCHMARK_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_BENCHMARK_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_BENCHMARK_WORDS} AS words, least(len(words), 13) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size,
           unnest([words[n + 1 : n + size] FOR n IN range(len(words) - size + 1)]) AS passage
    FROM items WHERE size > 0
), passages AS (
    SELECT number, size,
           unnest(range(len(words) - size + 1)) AS place,
           unnest([words[n + 1 : n + size] FOR n IN range(len(words) - size + 1)]) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT number, item_id, unnest(range(place, place + size)) AS word
    FROM passages JOIN windows USING (size, passage)
)
SELECT any_value(doc_id) AS doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= any_value(n_words) AS contaminated
FROM (SELECT number, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (number)
GROUP BY number
"""

# Every five hex digits (20 bits) map to four Base32 characters.
ARCHIVE_ROUND_TRIP = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
           min(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           '{ascii_uppercase}234567'[
               (('0x' || substr(digits, n // 4 * 5 + 1, 5))::INTEGER >> (15 - n % 4 * 5)) % 32 + 1
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id > original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id > original THEN original END AS refers_to
FROM payloads
"""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id::BIGINT AS vec_id, min(embedding)::DOUBLE[] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])
    GROUP BY vec_id
), products AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
           list_dot_product(asking.vector, offered.vector) AS score
    FROM vectors AS asking JOIN vectors AS offered ON len(asking.vector) = len(offered.vector)
    WHERE asking.vec_id % 20 = 0 AND asking.vec_id != offered.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM products QUALIFY rank <= 20
"""

"""DuckDB SQL equivalents of the queries in :mod:`fieldsky.llm.queries` that can be expressed in SQL."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_TOKEN_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_ngrams_sql(size: int) -> str:
    return f"[words[i:i + {size - 1}] FOR i IN range(1, greatest(len(words) - {size - 2}, 2)) IF len(words) > 0]"


JACCARD_JOIN = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, unnest({_word_ngrams_sql(4)}) AS shingle
          FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WHITESPACE_TOKEN_PATTERN}) AS words FROM documents))),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, partner FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id"""

DECONTAMINATION = f"""
WITH windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item, unnest({_word_ngrams_sql(13)}) AS run
    FROM (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_TOKEN_PATTERN}) AS words FROM benchmark)),
words AS MATERIALIZED (
    SELECT doc_id, i, word, sum(length(gap) + length(word)) OVER in_text AS stop,
           list(word) OVER (in_text ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(found) AS word, unnest(gaps) AS gap, generate_subscripts(found, 1) AS i
          FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_TOKEN_PATTERN}) AS found,
                       regexp_split_to_array({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_TOKEN_PATTERN}) AS gaps FROM documents))
    WHERE word IS NOT NULL WINDOW in_text AS (PARTITION BY doc_id ORDER BY i)),
hits AS MATERIALIZED (
    SELECT doc_id, item, unnest(range(i, i + len(run))) AS i
    FROM (SELECT doc_id, i, ahead[:unnest((SELECT list(DISTINCT len(run)) FROM windows))] AS run FROM words)
    JOIN windows USING (run)),
runs AS (
    SELECT doc_id, count(*) AS size, min(stop - length(word)) AS start, max(stop) AS stop
    FROM (SELECT *, i - row_number() OVER (PARTITION BY doc_id ORDER BY i) AS run_no
          FROM words SEMI JOIN hits USING (doc_id, i))
    GROUP BY doc_id, run_no)
SELECT doc_id, len(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_TOKEN_PATTERN})) AS n_words, coalesce(hit, 0)::BIGINT AS n_hit,
       coalesce(len(items), 0) AS n_items, sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(places, '') AS spans
FROM documents
LEFT JOIN (SELECT doc_id, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY 1) USING (doc_id)
LEFT JOIN (SELECT doc_id, sum(size) AS hit, string_agg(start || ':' || stop, ',' ORDER BY start) AS places
           FROM runs GROUP BY 1) USING (doc_id)"""

"""DuckDB SQL reference implementations of the corpus queries that have an exact result.

These statements compare words and lines directly, whereas the operators compare hashes.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_SPACE = r"[\x20\x09-\x0D]"
_WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _ngrams_sql(table: str, size: int) -> str:
    """Build a subquery with the n-gram (``run``) of up to ``size`` words at each ``start``."""
    return f"""(
        SELECT row_no, start, list(word) OVER (
            PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
        ) AS run
        FROM (SELECT row_no, unnest(range(len(words))) AS start, unnest(words) AS word FROM {table})
    )"""


BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT}, '{_ALPHANUMERIC_WORD}') AS words
    FROM documents
), items AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, item_id::VARCHAR AS item_id,
           regexp_extract_all({_LOWERCASE_TEXT}, '{_ALPHANUMERIC_WORD}') AS words
    FROM benchmark
), wanted AS (
    SELECT item_id, run AS phrase FROM {_ngrams_sql("items", 10)} JOIN items USING (row_no)
    WHERE len(run) = 10 OR start = 0
), hit_words AS (
    SELECT row_no, item_id, unnest(range(start, start + len(phrase))) AS word
    FROM {_ngrams_sql("docs", 10)} JOIN wanted ON run[1] = phrase[1] AND run[1:len(phrase)] = phrase
), hits AS (
    SELECT row_no, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

DEDUPLICATED_LINES = f"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS MATERIALIZED (
    SELECT *, regexp_replace({_LOWERCASE_TEXT}, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS line_key
    FROM (
        SELECT row_no, doc_id, unnest(range(len(lines))) AS place, unnest(lines) AS text FROM docs
    )
), shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT [doc_id]) >= 3
), judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

QUALITY_VERDICTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '{_WHITESPACE_DELIMITED_WORD}') AS words,
           list_filter(
               string_split(body, chr(10)), lambda line: regexp_matches(line, '{_WHITESPACE_DELIMITED_WORD}')
           ) AS lines
    FROM documents
), repeated AS (
    SELECT row_no, start FROM {_ngrams_sql("docs", 8)} WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word) AS repeats
    FROM (SELECT row_no, unnest(range(start, start + 8)) AS word FROM repeated) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '{_SPACE}+', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT (base_failed
            OR 100 * n_dup_lines > 50 * len(lines)
            OR 100 * n_symbols > 25 * n_words
            OR 100 * len(regexp_extract_all(body, '[0-9]')) > 40 * length(body)
            OR 100 * len(regexp_extract_all(body, '\p{{Lu}}')) > 40 * length(body)) AS kept
FROM docs LEFT JOIN covered USING (row_no)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT}, '{_WHITESPACE_DELIMITED_WORD}') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, array_to_string(run, ' ') AS shingle FROM {_ngrams_sql("docs", 5)}
    WHERE len(run) = 5 OR start = 0
), sets AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS size
    FROM docs LEFT JOIN shingles USING (row_no) GROUP BY row_no, doc_id
), members AS MATERIALIZED (
    SELECT * FROM sets JOIN shingles USING (row_no) WHERE doc_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT one.doc_id, other.doc_id AS neighbour
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.row_no, one.doc_id, one.size, other.row_no, other.doc_id, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, neighbour FROM links
    UNION
    SELECT reachable.doc_id, links.neighbour
    FROM reachable JOIN links ON reachable.neighbour = links.doc_id
), components AS (
    SELECT doc_id, min(neighbour) AS smallest FROM reachable GROUP BY doc_id
)
SELECT doc_id, size AS n_shingles, coalesce(smallest, doc_id) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN components USING (doc_id)
"""

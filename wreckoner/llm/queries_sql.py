"""Naive DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _repeated_positions_sql(window_size: int, partition_by: str) -> str:
    """Build SQL for word positions in ``split`` covered by windows duplicated on ``partition_by``."""
    return f"""
    SELECT DISTINCT doc_id, unnest(range(start, start + {window_size})) AS place
    FROM (SELECT doc_id, start FROM (
              SELECT doc_id, start, array_to_string(words[start:start + {window_size - 1}], ' ') AS run
              FROM (SELECT *, unnest(range(1, len(words) - {window_size - 2})) AS start FROM split))
          QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1)
    """


REPEATED_SPAN_DIGESTS = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN ({_repeated_positions_sql(35, "run")}) USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

QUALITY_COUNTS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS.format("text")} AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF len({_WORDS.format("line")}) > 0] AS lines
    FROM documents),
repeats AS (
    SELECT doc_id, count(*) AS n FROM ({_repeated_positions_sql(8, "doc_id, run")}) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

# DuckDB has no CRC-32 function, so the held-out ids are passed in as the $held_out parameter.
UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_LOWER_WORDS}, ' ')) AS token FROM documents),
counts AS (
    SELECT token, count(*) AS c FROM tokens
    WHERE NOT list_contains($held_out, doc_id) GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
               array_to_string(words[i:i + 2], ' ')
               FOR i IN range(1, greatest(len(words) - 2, sign(len(words))) + 1)]) AS shingles
    FROM (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents)),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

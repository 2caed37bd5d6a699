"""What the corpus queries return, stated in DuckDB's SQL without any hashing or filtering. Tests compare the two."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(width: int | str) -> str:
    """The list of all runs of so many ``words``, or of the one run of all if there are fewer."""
    skips = f"range(greatest(len(words) - {width}, 0) + 1)"
    return f"[array_to_string(words[skipped + 1 : skipped + {width}], ' ') FOR skipped IN {skips}]"


NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, unnest({_ngrams_sql(4)}) AS shingle FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
degrees AS (SELECT one AS doc_id, count(*) AS degree FROM links WHERE one <> other GROUP BY ALL),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links ON doc_id = one WHERE origin < other)
SELECT doc_id, n_shingles, min(origin) AS component_id, coalesce(degree, 0) AS n_links
FROM sizes JOIN reached USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = f"""
WITH
worded AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_TOKENS} AS words FROM benchmark),
known AS (
    SELECT item_id, least(len(words), 13) AS width, unnest({_ngrams_sql(13)}) AS spelled FROM items WHERE len(words) > 0),
seen AS (
    SELECT doc_id, unnest({_ngrams_sql("width")}) AS spelled, unnest(range(len(words) - width + 1)) AS place
    FROM worded JOIN (SELECT DISTINCT width FROM known) ON width <= len(words)),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM seen JOIN known USING (spelled)),
counted AS (
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
"""

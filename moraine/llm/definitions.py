"""DuckDB reference queries for the job outputs that can be expressed in plain SQL. Not designed to scale."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(table: str, key: str, words_expr: str, max_words: int) -> str:
    """Build a query for each zero-based word position (``place``) and the n-gram (``run``) starting there."""
    return f"""
        SELECT {key}, n_words, place,
            list(word) OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {max_words - 1} FOLLOWING)
                AS run
        FROM (
            SELECT {key}, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
            FROM (SELECT {key}, {words_expr} AS words FROM {table})
        )"""


TEXT_MEASURES_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS words
    FROM (FROM runs QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(split.words) AS n_words, coalesce(length(array_to_string(split.words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated.words, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run
    FROM ({_ngrams_sql("documents", "doc_id", f"regexp_extract_all({_LOWER_CASE}, {_WORD})", 5)})
    WHERE len(run) = least(n_words, 5)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members AS a JOIN members AS b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
GROUP BY doc_id, size
"""

BASE_LICENSE_PHRASES_SQL = f"""
WITH phrases(phrase, label) AS (
    VALUES (['cc', 'by'], 'cc-by'), (['general', 'public', 'license'], 'gpl'),
        (['all', 'rights', 'reserved'], 'reserved')
), places AS (
    SELECT doc_id, label, place
    FROM ({_ngrams_sql("documents", "doc_id", _NORMALISED_WORDS, 3)}) JOIN phrases ON run[1] = phrase[1]
    WHERE run[:len(phrase)] = phrase
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len({_NORMALISED_WORDS}) AS n_words FROM documents) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (
    SELECT row_number() OVER () AS line, CAST(item_id AS varchar) AS item_id, text FROM benchmark
), windows AS (
    SELECT item_id, len(run) AS size, run
    FROM ({_ngrams_sql("items", "line, item_id", _NORMALISED_WORDS, 13)})
    WHERE len(run) = least(n_words, 13)
), runs AS (
    SELECT doc_id, place, size, run[:size] AS run
    FROM ({_ngrams_sql("documents", "doc_id", _NORMALISED_WORDS, 13)}), (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id, place + unnest(range(size)) AS place FROM runs JOIN windows USING (size, run)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len({_NORMALISED_WORDS}) AS n_words FROM documents) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

"""Independent DuckDB SQL reference queries for the exactly reproducible parts of the corpus plans' results."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

TEXT_METRICS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
),
repeated AS (SELECT doc_id, place FROM windows WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def _build_similarity_groups_sql(shingle_size: int, min_jaccard_percent: int) -> str:
    return f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {shingle_size - 1} FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = {shingle_size}
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= {min_jaccard_percent} * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id
FROM reached GROUP BY doc_id
"""


SIMILAR_GROUPS = _build_similarity_groups_sql(4, 85)
NEAR_DUPLICATE_GROUPS = _build_similarity_groups_sql(5, 80)

_BENCHMARK_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_HITS = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_BENCHMARK_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item, width, unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1 : i + width])) AS run
    FROM items WHERE width > 0
),
texts AS (SELECT doc_id, {_BENCHMARK_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM placed
),
runs AS (SELECT doc_id, place, next_words[:width] AS run FROM ahead, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT place + step) AS n, list_sort(list(DISTINCT item)) AS found
    FROM runs JOIN windows USING (run) JOIN range(10) AS steps(step) ON step < width GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

_SEARCH_TERMS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

CLOSEST_DOCUMENTS = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_SEARCH_TERMS} AS terms FROM documents),
corpus AS (SELECT count(*) AS n_texts, sum(len(terms)) AS n_terms FROM texts WHERE len(terms) > 0),
postings AS (
    SELECT *, count(*) AS tf FROM (SELECT row_no, doc_id, len(terms) AS n, unnest(terms) AS term FROM texts)
    GROUP BY ALL
),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_texts + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, n_texts
),
asked AS (SELECT DISTINCT item_id, unnest({_SEARCH_TERMS}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_texts // n_terms))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term), corpus GROUP BY item_id, row_no, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

_LETTER_RUNS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')"
)

SOURCE_DIVERGENCES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        {_LETTER_RUNS} AS terms
    FROM documents
),
uses AS (SELECT row_no, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 3),
counts AS (SELECT lang, source, term, count(*) AS own FROM uses GROUP BY ALL),
shares AS (
    SELECT lang, source, term, own,
        1 + 1000000000 * (coalesce(own, 0) + 1) // sum(coalesce(own, 0) + 1) OVER whole_source AS p,
        1 + 1000000000 * (n + 1) // sum(n + 1) OVER whole_source AS q
    FROM (SELECT DISTINCT lang, source FROM texts) LEFT JOIN kept USING (lang)
        LEFT JOIN counts USING (lang, source, term)
    WINDOW whole_source AS (PARTITION BY lang, source)
),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce(sum((a.p - b.p) * (a.p - b.p) // b.p), 0) AS value
    FROM shares AS a JOIN shares AS b
        ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE own > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""

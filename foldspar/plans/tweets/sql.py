"""Independent DuckDB reference queries for the tweet features."""

from foldspar.plans.sql_fragments import WHITE_SPACE, tokenize_sql, tfidf_sql

TERM_COUNTS = f"""
WITH posts AS (SELECT DISTINCT id, tweet FROM tweets)
SELECT term, count(*) AS n_occurrences, count(DISTINCT id) AS n_documents,
    ln((1 + (SELECT count(*) FROM posts)) / (1 + count(DISTINCT id))) + 1 AS idf
FROM (SELECT id, unnest({tokenize_sql("tweet")}) AS term FROM posts) GROUP BY term
"""

POST_TFIDF = f"WITH documents AS (SELECT DISTINCT id, tweet FROM tweets), {tfidf_sql('id', 'tweet')}"

TOKEN_SEQUENCES = f"""
WITH cleaned AS (
    SELECT DISTINCT id,
        trim(regexp_replace(replace(lower(coalesce(tweet, '')), 'â€˜', ''), '[{WHITE_SPACE}]+', ' ', 'g'))
            AS clean_text
    FROM tweets
),
tokenised AS (SELECT *, if(clean_text = '', [], string_split(clean_text, ' ')) AS tokens FROM cleaned),
slots AS (
    SELECT id, unnest(range(277)) AS place,
        unnest(list_resize(['[CLS]'] || tokens[1:275] || ['[SEP]'], 277, '[PAD]')) AS token
    FROM tokenised
),
known AS (SELECT token, token_index FROM vocab_tokens WHERE vocab = 'tweet'),
encoded AS (
    SELECT id,
        list(coalesce(token_index, (SELECT token_index FROM known WHERE token = '[UNK]')) ORDER BY place)
            AS input_ids,
        list((token <> '[PAD]')::INT ORDER BY place) AS attention_mask, list(0) AS segment_ids
    FROM slots LEFT JOIN known USING (token) GROUP BY id
)
SELECT id, clean_text, len(tokens)::INT AS n_tokens, input_ids, attention_mask, segment_ids
FROM tokenised JOIN encoded USING (id)
"""

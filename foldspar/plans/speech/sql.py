"""Independent DuckDB reference queries for the speech plans with exact results."""

from foldspar.plans.sql_fragments import WHITE_SPACE

_ALPHABET = (
    "(SELECT list(token ORDER BY token_index) FROM vocab_tokens WHERE vocab = 'speech')"
)

CORPUS_HOURS = """
WITH clips AS (
    SELECT corpus, split, audio.sampling_rate AS rate,
        CASE WHEN len(audio.samples) > 0 AND rate > 0 THEN len(audio.samples) END AS usable_samples
    FROM speech_clips
)
SELECT corpus, split, count(*) AS n_clips, count(usable_samples) AS n_usable,
    coalesce(sum(usable_samples), 0)::BIGINT AS n_samples,
    coalesce(sum(usable_samples / rate), 0) / 3600 AS hours
FROM clips GROUP BY ALL
"""

_ENCODED_CLIPS_CTE = rf"""
plain AS (
    SELECT *, {_ALPHABET} AS alphabet,
        trim(regexp_replace(lower(sentence), '[\p{{P}}{WHITE_SPACE}]+', ' ', 'g')) AS text
    FROM speech_clips WHERE sentence IS NOT NULL
),
spelt AS (
    SELECT *, list_transform(
        regexp_extract_all(replace(text, ' ', '|'), '.'),
        lambda letter: coalesce(list_position(alphabet, letter), list_position(alphabet, '<unk>')) - 1
    ) AS ids
    FROM plain
),
trainable AS (
    SELECT clip_path, split, text, ids, audio.samples AS samples FROM spelt
    WHERE len(audio.samples) > 0 AND audio.sampling_rate = 16000
)"""

PREPARED_CLIPS = f"""
WITH {_ENCODED_CLIPS_CTE},
measured AS (
    SELECT *, list_avg(samples::DOUBLE[]) AS middle, list_var_pop(samples::DOUBLE[]) AS spread FROM trainable
)
SELECT clip_path, split, text, ids AS label_ids, len(samples)::INT AS input_length,
    list_transform(samples, lambda x: ((x - middle) / sqrt(spread + 1e-7))::FLOAT) AS input_values
FROM measured WHERE split IN ('train', 'validation')
"""

PADDED_BATCHES = f"""
WITH {_ENCODED_CLIPS_CTE},
batched AS (
    SELECT *, (row_number() OVER (PARTITION BY split ORDER BY clip_path) - 1) // 16 AS batch_no FROM trainable
),
measured AS (
    SELECT *, (max(len(samples)) OVER batch)::INT AS padded_length,
        (max(len(ids)) OVER batch)::INT AS label_length
    FROM batched WINDOW batch AS (PARTITION BY split, batch_no)
)
SELECT clip_path, split, batch_no, padded_length, label_length,
    list_resize(samples, padded_length, 0) AS input_values,
    list_resize(list_transform(samples, lambda x: 1), padded_length, 0) AS attention_mask,
    list_resize(ids, label_length, -100) AS label_ids
FROM measured
"""

FRAME_LOG_PROBABILITIES = f"""
WITH frames AS (
    SELECT utterance, {_ALPHABET} AS alphabet, unnest(range(len(scores)))::INT AS frame_no,
        unnest(scores)::DOUBLE[] AS frame
    FROM frame_scores
),
peaks AS (SELECT *, list_max(frame) AS peak FROM frames)
SELECT utterance, frame_no, list_position(frame, peak) - 1 AS best_index,
    alphabet[best_index + 1] AS best_token,
    -ln(list_sum(list_transform(frame, lambda score: exp(score - peak)))) AS best_log_prob,
    best_log_prob + frame[list_position(alphabet, '<pad>')] - peak AS blank_log_prob
FROM peaks
"""

GREEDY_TOKENS_CTE = f"""
lettered AS (SELECT *, {_ALPHABET} AS alphabet FROM frame_scores WHERE scores IS NOT NULL),
paths AS (
    SELECT utterance,
        list_transform(scores, lambda frame: alphabet[list_position(frame, list_max(frame))]) AS path
    FROM lettered
),
decoded AS (
    SELECT utterance, len(path)::INT AS n_frames,
        list_filter(path, lambda token, place: token <> '<pad>' AND (place = 1 OR token <> path[place - 1]))
            AS tokens
    FROM paths
)"""

# DuckDB's edit distance compares bytes, so compute the word-level Levenshtein matrix one reference word at a time.
_EDIT_DISTANCE_CTE = f"""
WITH RECURSIVE {_ENCODED_CLIPS_CTE}, {GREEDY_TOKENS_CTE},
pairs AS (
    SELECT client_id, corpus,
        regexp_extract_all(concat(array_to_string(list_transform(ids, lambda id: alphabet[id + 1]), '')), '[^|]+')
            AS spoken,
        regexp_extract_all(concat(array_to_string(tokens, '')), '[^|]+') AS heard
    FROM spelt JOIN decoded ON utterance = clip_path WHERE split = 'validation'
),
distances(client_id, corpus, spoken, heard, done, costs) AS (
    SELECT client_id, corpus, spoken, heard, 0::BIGINT, range(len(heard) + 1) FROM pairs
    UNION ALL
    SELECT client_id, corpus, spoken, heard, done + 1,
        list_transform(slack, lambda cost, place: list_min(slack[1:place]) + place)
    FROM (
        SELECT *, list_transform(costs, lambda cost, place:
            least(cost + 1, costs[place - 1] + (heard[place - 1] <> spoken[done + 1])::INT) - place) AS slack
        FROM distances WHERE done < len(spoken)
    )
)"""

_WER_AGGREGATES = """count(*) AS n_clips, sum(costs[-1])::BIGINT AS n_edits, sum(done)::BIGINT AS n_words,
    n_edits / nullif(n_words, 0) AS wer
FROM distances WHERE done = len(spoken)"""

WORD_ERROR_RATES = f"""{_EDIT_DISTANCE_CTE}
SELECT coalesce(corpus, 'ALL') AS corpus, {_WER_AGGREGATES} GROUP BY ROLLUP (corpus) HAVING count(*) > 0
"""

SPEAKER_ERROR_RATES = (
    f"{_EDIT_DISTANCE_CTE} SELECT client_id, {_WER_AGGREGATES} GROUP BY client_id"
)

_TRANSCRIPT_WORDS_EXPR = (
    "regexp_extract_all(lower(replace(sentence, 'İ', 'i ')), '[a-z'']+')"
)

WORD_NGRAMS = f"""
WITH sequences AS (
    SELECT ['<s>'] || {_TRANSCRIPT_WORDS_EXPR} || ['</s>'] AS entries
    FROM speech_clips WHERE split = 'train' AND sentence IS NOT NULL
),
runs AS (
    SELECT unnest(list_transform(range(len(entries) - n + 1), lambda i: entries[i + 1 : i + n])) AS run
    FROM sequences, range(1, 4) AS lengths(n)
)
SELECT array_to_string(run, ' ') AS ngram, len(run)::INT AS n_words, count(*) AS n_occurrences,
    count(*) / sum(count(*)) OVER (PARTITION BY run[: len(run) - 1]) AS probability
FROM runs WHERE run <> ['<s>'] GROUP BY run
"""

TRANSCRIPT_PERPLEXITY = f"""
WITH sequences AS (
    SELECT clip_path, ['<s>'] || {_TRANSCRIPT_WORDS_EXPR} || ['</s>'] AS entries
    FROM speech_clips WHERE split = 'validation' AND sentence IS NOT NULL
),
placed AS (SELECT clip_path, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM sequences),
known AS (SELECT clip_path, place, coalesce(ngram, '<unk>') AS w FROM placed LEFT JOIN language_model ON ngram = entry),
triples AS (
    SELECT *, lag(w, 2) OVER clip AS u, lag(w) OVER clip AS v FROM known
    WINDOW clip AS (PARTITION BY clip_path ORDER BY place)
),
scored AS (
    SELECT clip_path, w, coalesce(uvw.log10_prob, coalesce(uv.log10_backoff, 0)
        + coalesce(vw.log10_prob, coalesce(just_v.log10_backoff, 0) + just_w.log10_prob)) AS score
    FROM triples
    LEFT JOIN language_model AS uvw ON uvw.ngram = u || ' ' || v || ' ' || w
    LEFT JOIN language_model AS uv ON uv.ngram = u || ' ' || v
    LEFT JOIN language_model AS vw ON vw.ngram = v || ' ' || w
    LEFT JOIN language_model AS just_v ON just_v.ngram = v
    LEFT JOIN language_model AS just_w ON just_w.ngram = w
    WHERE place > 1
)
SELECT clip_path, (count(*) - 1)::INT AS n_words, count(*) FILTER (w = '<unk>')::INT AS n_unknown,
    sum(score) AS log10_prob, pow(10, -avg(score)) AS perplexity
FROM scored GROUP BY clip_path
"""

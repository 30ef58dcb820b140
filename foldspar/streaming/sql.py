"""Independent DuckDB batch reference queries for the streaming jobs' final results."""

from foldspar.plans.churn.sql import NULL_COUNT_EXPR
from foldspar.plans.rain.sql import DISTINCT_REPORTS_CTE
from foldspar.plans.speech.sql import GREEDY_TOKENS_CTE

# Ridge regression on two features, solved by Cramer's rule.
CHURN_SCORES = f"""
WITH marked AS (SELECT *, split = 'train' AND churn IS NOT NULL AS labelled FROM subscribers),
inputs AS (
    SELECT user_id, labelled, churn AS y, {NULL_COUNT_EXPR} AS a,
        coalesce(regularity, avg(regularity) FILTER (labelled) OVER (), 0) AS b
    FROM marked
),
sums AS (
    SELECT avg(a) AS mean_a, avg(b) AS mean_b, avg(y) AS mean_y, regr_sxy(a, a) + 1 AS aa,
        regr_sxy(b, b) + 1 AS bb, regr_sxy(a, b) AS ab, regr_sxy(a, y) AS ay, regr_sxy(b, y) AS yb
    FROM inputs WHERE labelled
),
model AS (
    SELECT (ay * bb - yb * ab) / (aa * bb - ab * ab) AS per_a, (yb * aa - ay * ab) / (aa * bb - ab * ab) AS per_b,
        mean_y - per_a * mean_a - per_b * mean_b AS intercept
    FROM sums
)
SELECT user_id, a AS missing_values, b AS regularity_filled,
    (SELECT abs(intercept + per_a * a + per_b * b) FROM model) AS score
FROM inputs
"""

DAILY_ACCURACY = f"""
WITH {DISTINCT_REPORTS_CTE}
SELECT report_time::DATE AS report_date, coalesce(district, 'Unknown') AS district, count(*) AS n_reports,
    count(forecast = target) AS n_scored, count(*) FILTER (forecast = target) AS n_correct,
    n_correct / nullif(n_scored, 0) AS accuracy
FROM reports WHERE report_time IS NOT NULL GROUP BY 1, 2
"""

GREEDY_TRANSCRIPTS = f"""
WITH {GREEDY_TOKENS_CTE}
SELECT utterance, n_frames, len(tokens)::INT AS n_tokens,
    trim(replace(concat(array_to_string(tokens, '')), '|', ' ')) AS text
FROM decoded
"""

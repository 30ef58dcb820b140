"""Independent DuckDB reference queries for the cross-task reports."""

CLASS_BALANCE = """
WITH labels(task, id, split, class_name) AS (
    SELECT 'subscribers', user_id, split, churn::VARCHAR FROM subscribers
    UNION SELECT 'survey_responses', person_id, split, target::VARCHAR FROM survey_responses
    UNION SELECT 'policies', id, split, target::VARCHAR FROM policies
    UNION SELECT 'rain_reports', id, split, target FROM rain_reports
    UNION SELECT 'tweets', id, split, if(label NOT IN (0, 1), 2, label)::VARCHAR FROM tweets
),
counted AS (
    SELECT task, class_name, count(*) AS n_rows FROM labels
    WHERE split = 'train' AND class_name IS NOT NULL GROUP BY ALL
)
SELECT *, round_even(10000 * n_rows / sum(n_rows) OVER own, 0) / 100 AS share_pct,
    sum(n_rows) OVER own / (count(*) OVER own * n_rows) AS weight
FROM counted WINDOW own AS (PARTITION BY task)
"""

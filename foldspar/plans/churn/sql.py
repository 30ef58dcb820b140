"""Independent DuckDB reference queries that compute the exact expected results for the churn plans."""

from foldspar.plans.sql_fragments import label_encode_sql, format_each, tfidf_sql

_BILLING = ("montant", "frequence_rech", "revenue", "arpu_segment", "frequence")
_CALLS_AND_DATA = ("data_volume", "on_net", "orange", "tigo", "zone1", "zone2")
_USAGE = (*_BILLING, *_CALLS_AND_DATA, "regularity", "freq_top_pack")

NULL_COUNT_EXPR = format_each(
    "({0} IS NULL)::INT", ["region", "tenure", "top_pack", *_USAGE], " + "
)

_IMPUTED_PLAN_EXPR = """coalesce(top_pack, (
    SELECT top_pack FROM subscribers WHERE split = 'train' AND top_pack IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))"""

_NEIGHBOURS_TEMPLATE = """last_value({0} IGNORE NULLS) OVER earlier AS {0}_before,
    max(CASE WHEN {0} IS NOT NULL THEN line END) OVER earlier AS {0}_from,
    last_value({0} IGNORE NULLS) OVER later AS {0}_after,
    min(CASE WHEN {0} IS NOT NULL THEN line END) OVER later AS {0}_to"""

_INTERPOLATION_TEMPLATE = """CASE WHEN {0} IS NOT NULL OR {0}_after IS NULL THEN {0}_before
    ELSE {0}_before + ({0}_after - {0}_before) / ({0}_to - {0}_from) * (line - {0}_from) END AS {0}"""

_INTERPOLATED_CTE = f"""
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY row_no) AS line FROM subscribers),
neighboured AS (
    SELECT *, {format_each(_NEIGHBOURS_TEMPLATE, _BILLING)} FROM numbered
    WINDOW earlier AS (PARTITION BY split ORDER BY line), later AS (PARTITION BY split ORDER BY line DESC)
),
interpolated AS (
    SELECT user_id, split, tenure, regularity, {NULL_COUNT_EXPR} AS missing_values,
        coalesce(region, 'NO_REGION') AS region, {_IMPUTED_PLAN_EXPR} AS top_pack, {format_each(_INTERPOLATION_TEMPLATE, _BILLING)},
        {format_each("coalesce({0}, 0) AS {0}", [*_CALLS_AND_DATA, "freq_top_pack"])}
    FROM neighboured
),
cleaned AS (
    SELECT * REPLACE (
        coalesce(frequence_rech, (SELECT avg(frequence_rech) FROM interpolated WHERE split = 'train'))
        AS frequence_rech)
    FROM interpolated
)"""

CLEAN_SUBSCRIBERS = (
    f"{_INTERPOLATED_CTE} SELECT * EXCLUDE (split, tenure, regularity) FROM cleaned"
)

PLAN_FEATURES = f"""
WITH plans AS (SELECT user_id, regularity, coalesce({_IMPUTED_PLAN_EXPR}, '') AS plan FROM subscribers),
priced AS (SELECT *, regexp_extract_all(plan, '([0-9]+)F', 1) AS found FROM plans),
slotted AS (
    SELECT *, list_transform(['0', '0', '0'] || if(len(found) > 3, [], found), lambda x: try_cast(x AS BIGINT))
        AS prices
    FROM priced
)
SELECT user_id,
    CASE WHEN regexp_matches(plan, '[Oo]n[- ]net') THEN 1 WHEN regexp_matches(plan, '[Dd]ata') THEN 2
        WHEN regexp_matches(plan, '[Aa]ll[- ]net') THEN 3 ELSE 0 END AS plan_type,
    try_cast(regexp_extract(plan || ' 0GB', '([0-9]+)GB', 1) AS BIGINT) AS n_gb,
    try_cast(regexp_extract(plan || ' 0MB', '([0-9]+)MB', 1) AS BIGINT) AS n_mb,
    try_cast(regexp_extract(plan || ' 0d', '([0-9]+)[Dd]', 1) AS BIGINT) AS n_days,
    prices[-3] AS f1, prices[-2] AS f2, prices[-1] AS f3, length(plan)::INT AS plan_length,
    (f1::DOUBLE + f2::DOUBLE + f3::DOUBLE) / nullif(regularity, 0) AS spend_trend
FROM slotted
"""

_PER_MONTH_TEMPLATE = """if({0} = 0 OR min_months = 0, 0, {0} / min_months) AS {0}_per_min,
    if({0} = 0 OR max_months = 0, 0, {0} / max_months) AS {0}_per_max"""

TENURE_FEATURES = f"""{_INTERPOLATED_CTE},
parsed AS (
    SELECT *, regexp_extract_all(tenure, '[0-9]+')::DOUBLE[] AS numbers,
        regexp_extract(concat(top_pack, ' 0GB'), '([0-9]+)GB', 1)::DOUBLE AS gb,
        regexp_extract(concat(top_pack, ' 0MB'), '([0-9]+)MB', 1)::DOUBLE AS mb
    FROM interpolated
)
SELECT user_id, list_position(['D', 'E', 'F', 'G', 'H', 'I', 'J', 'K'], left(tenure, 1)) AS tenure_rank,
    CASE WHEN len(numbers) = 2 THEN numbers[1] WHEN len(numbers) > 0 THEN 0 END AS min_months,
    if(len(numbers) = 2, numbers[2], numbers[1]) AS max_months,
    CASE WHEN len(numbers) = 2 THEN list_avg(numbers) WHEN len(numbers) > 0 THEN 24 END AS avg_months,
    {format_each(_PER_MONTH_TEMPLATE, ["gb", "mb", "montant"])}
FROM parsed
"""

USAGE_RATIOS = f"""{_INTERPOLATED_CTE},
divisors AS (SELECT *, nullif(regularity, 0) AS days, nullif(orange + tigo, 0) AS calls FROM interpolated)
SELECT user_id,
    if(zone1 = 0 OR zone2 = 0 OR montant = 0, 0, montant / nullif(zone1 + zone2, 0)) AS spread_zones,
    coalesce(montant / calls, 0) AS spread_nets,
    if(orange = 0 AND tigo = 0, 0, montant * frequence_rech / calls) AS spread_nets_total,
    montant / days AS mon_reg, revenue / days AS rev_reg, arpu_segment / days AS segment_reg,
    rev_reg - mon_reg AS profit_reg, frequence / nullif(frequence_rech, 0) AS freq_per_rech,
    CASE WHEN regularity > -1 THEN ln(1 + regularity::DOUBLE) END AS reg_log,
    if(data_volume = 0, 0, data_volume / days) AS avg_data, if(on_net = 0, 0, on_net / days) AS avg_net,
    if(coalesce(arpu_segment, 0) = 0, 0, arpu_segment / days) AS avg_arpu
FROM divisors
"""

PROFIT_FEATURES = f"""{_INTERPOLATED_CTE}
SELECT user_id,
    if(montant = 0 OR frequence_rech = 0, 0, montant / frequence_rech) AS usage_amnt,
    if(montant = 0 OR frequence_rech = 0, 0, montant * frequence_rech) AS total_amnt,
    if(revenue = 0 OR frequence = 0, 0, revenue / frequence) AS avg_income,
    if(revenue = 0 OR frequence = 0, 0, revenue * frequence) AS total_income,
    if(arpu_segment = 0 OR frequence = 0, 0, arpu_segment / frequence) AS arpu_avg,
    if(arpu_segment = 0 OR frequence = 0, 0, arpu_segment * frequence) AS total_arpu,
    if(frequence = 0, 0, frequence_rech * frequence) AS freq_freq_rech, revenue - montant AS main_profit,
    total_income - total_amnt AS customer_profit, avg_income - usage_amnt AS customer_profit_avg
FROM cleaned
"""

CATEGORY_CODES = f"""
WITH filled AS (
    SELECT user_id, split, coalesce(region, 'NO_REGION') AS region, tenure, {_IMPUTED_PLAN_EXPR} AS plan FROM subscribers
),
regions AS (
    SELECT region, (row_number() OVER (ORDER BY region))::INT AS region_code
    FROM filled WHERE split = 'train' GROUP BY region
)
SELECT user_id, region_code, {label_encode_sql("tenure")} AS tenure_code, {label_encode_sql("plan")} AS top_pack_code
FROM filled LEFT JOIN regions USING (region)
"""

_FEATURE_QUERIES = (
    CLEAN_SUBSCRIBERS,
    CATEGORY_CODES,
    PLAN_FEATURES,
    TENURE_FEATURES,
    USAGE_RATIOS,
    PROFIT_FEATURES,
)

FEATURE_TABLE = f"""
SELECT * FROM (SELECT user_id, split, churn FROM subscribers) {format_each("JOIN ({0}) USING (user_id)", _FEATURE_QUERIES, " ")}
"""

PLAN_TFIDF = f"""
WITH documents AS (
    SELECT user_id, coalesce(top_pack, (
        SELECT top_pack FROM subscribers WHERE top_pack IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS plan
    FROM subscribers
),
{tfidf_sql("user_id", "plan")}
"""

CATEGORY_COUNTS = """
SELECT column_name, category,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM (UNPIVOT subscribers ON region, tenure, top_pack INTO NAME column_name VALUE category) GROUP BY ALL
"""

HEAD_AND_TAIL_ROWS = """
WITH shown AS (
    SELECT *, 'head' AS side FROM subscribers
    QUALIFY row_number() OVER (PARTITION BY split ORDER BY row_no) <= 10
    UNION ALL
    SELECT *, 'tail' FROM subscribers
    QUALIFY row_number() OVER (PARTITION BY split ORDER BY row_no DESC) <= 20
)
SELECT split, side, (row_number() OVER (PARTITION BY split, side ORDER BY row_no))::INT AS line_no,
    user_id, region, top_pack, montant
FROM shown
"""

_STANDARDIZE_TEMPLATE = """
    ({0} - avg({0}_train) OVER ())
        / if(min({0}_train) OVER () = max({0}_train) OVER (), 1, stddev_pop({0}_train) OVER ()) AS {0}_std,
    ({0} - min({0}_train) OVER ())
        / coalesce(nullif(max({0}_train) OVER () - min({0}_train) OVER (), 0), 1) AS {0}_minmax"""

SCALED_USAGE = f"""
SELECT user_id, {format_each(_STANDARDIZE_TEMPLATE, _USAGE)}
FROM (SELECT *, {format_each("CASE WHEN split = 'train' THEN {0}::DOUBLE END AS {0}_train", _USAGE)} FROM subscribers)
"""

LOW_REVENUE_ROC = """
WITH counted AS (
    SELECT coalesce(revenue, 0) AS cutoff, sum(churn) AS churned, sum(1 - churn) AS stayed
    FROM subscribers WHERE split = 'train' AND churn IS NOT NULL GROUP BY 1
)
SELECT cutoff, (sum(churned) OVER (ORDER BY cutoff))::BIGINT AS true_positives,
    (sum(stayed) OVER (ORDER BY cutoff))::BIGINT AS false_positives,
    true_positives / nullif(sum(churned) OVER (), 0) AS tpr,
    false_positives / nullif(sum(stayed) OVER (), 0) AS fpr
FROM counted
"""

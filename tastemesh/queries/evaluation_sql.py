"""DuckDB reference SQL for ``queries.evaluation``."""

from tastemesh.queries.inputs_sql import (
    COUNT_MEASURES,
    ERROR,
    HOLDOUT_CTE,
    RATED_CTE,
    RMSE_EXPR,
    SCORE_MEASURES,
    item_based,
    build_overlaps_cte,
    user_based,
)
from tastemesh.queries.neighborhood_sql import RECOMMEND_USER_BASED_SQL

ERRORS_CTE = f"""{HOLDOUT_CTE}, {user_based("predicted", "train", "requested")},
errors AS (SELECT *, {ERROR} AS abs_error FROM truth JOIN predicted USING (user_id, item_id))"""

BUCKET_EXPR = f"least(floor({ERROR}), 4)"
BUCKET_COUNT_EXPRS = ", ".join(
    f"count(prediction) FILTER ({BUCKET_EXPR} = {index})" for index in range(5)
)


def build_comparison_sql(label_col: str, metrics: str, *tables: str) -> str:
    """Build SQL for one row of metrics per prediction table, labeled with the table's name."""
    return " UNION ALL ".join(
        f"SELECT '{table.removeprefix('on_')}' AS {label_col}, {metrics} "
        f"FROM truth JOIN {table} USING (user_id, item_id)"
        for table in tables
    )


def build_split_score_sql(train_filter: str, test_filter: str) -> str:
    """Build SQL for the training set size and user-based test error of a split of ``rated``."""
    return f"""
WITH train AS (SELECT * FROM rated WHERE {train_filter}),
truth AS (SELECT user_id, item_id, rating FROM rated WHERE {test_filter}),
{user_based("predicted", "train", "truth")}
SELECT (SELECT count(*) FROM train) AS n_train, {SCORE_MEASURES}
FROM truth JOIN predicted USING (user_id, item_id)"""


def score_size(k: int) -> str:
    """Build SQL for the user-based RMSE with the ``k`` nearest neighbors."""
    return f"""(
WITH {user_based("predicted", "train", "requested", k)}
SELECT {k} AS k, count(prediction) AS n_scored, {RMSE_EXPR} AS rmse
FROM truth JOIN predicted USING (user_id, item_id))"""


PREDICTION_ERRORS_SQL = f"""
WITH {ERRORS_CTE}
SELECT user_id, item_id, rating, prediction, abs_error, abs_error ** 2 AS squared_error FROM errors
"""

ERROR_HISTOGRAM_SQL = f"""
WITH {ERRORS_CTE}
SELECT bucket, count(prediction) AS n
FROM (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'), (3, '>=3 and <4'), (4, '>=4'))
     t(low, bucket)
LEFT JOIN errors ON {BUCKET_EXPR} = low
GROUP BY 1
"""

RMSE_SQL = f"""
WITH {ERRORS_CTE}
SELECT (SELECT count(*) FROM requested) AS n_requested, count(prediction) AS n_scored,
       {RMSE_EXPR} AS rmse,
       sqrt(sum(abs_error ** 2) / (SELECT count(*) FROM requested)) AS rmse_requested
FROM errors
"""

ERROR_BY_USER_ACTIVITY_SQL = f"""
WITH {ERRORS_CTE}
SELECT CASE WHEN n >= 100 THEN 100 WHEN n >= 20 THEN 20 WHEN n >= 5 THEN 5 WHEN n >= 1 THEN 1
            ELSE 0 END AS min_ratings, {SCORE_MEASURES}
FROM errors LEFT JOIN (SELECT user_id, count(*) AS n FROM train GROUP BY 1) USING (user_id)
GROUP BY 1
"""

REPORT_MEASURES = (
    f"{COUNT_MEASURES}, [{BUCKET_COUNT_EXPRS}] AS buckets, {RMSE_EXPR} AS rmse"
)

EVALUATION_REPORT_SQL = f"""
WITH {HOLDOUT_CTE}, {build_overlaps_cte("item_overlaps", "train")},
alike AS (SELECT * FROM item_overlaps WHERE jaccard >= 0.5),
{user_based("user_based", "train", "requested")},
{item_based("item_based", "train")},
{item_based("item_based_similar", "train", "alike")}
{build_comparison_sql("method", REPORT_MEASURES, "user_based", "item_based", "item_based_similar")}
"""

ITEM_CF_LEAKAGE_SQL = f"""
WITH {HOLDOUT_CTE}, {item_based("on_all", "rated")}, {item_based("on_training", "train")}
{build_comparison_sql("basis", f"{SCORE_MEASURES}, avg({ERROR}) AS mae", "on_all", "on_training")}
"""

NEIGHBORHOOD_SIZE_SWEEP_SQL = f"""
WITH {HOLDOUT_CTE} {" UNION ALL ".join(map(score_size, (5, 10, 20, 50)))}
"""

FOLD_EXPR = "((user_id::HUGEINT + item_id) % 5 + 5) % 5"

CROSS_VALIDATE_USER_BASED_SQL = f"""
WITH {RATED_CTE}
SELECT fold::INT AS fold, n_scored, n_fallback, rmse
FROM range(5) t(fold), LATERAL ({build_split_score_sql(f"{FOLD_EXPR} <> fold", f"{FOLD_EXPR} = fold")})
WHERE n_scored > 0
"""

YEAR_EXPR = "year(make_timestamp(epoch_us(rated_at)))"

TEMPORAL_BACKTEST_SQL = f"""
WITH {RATED_CTE}, years AS (SELECT DISTINCT {YEAR_EXPR}::INT AS test_year FROM rated)
SELECT * FROM years, LATERAL ({build_split_score_sql(f"{YEAR_EXPR} < test_year", f"{YEAR_EXPR} = test_year")})
WHERE n_train > 0
"""

RANKING_METRICS_SQL = f"""
WITH {HOLDOUT_CTE},
lists AS ({RECOMMEND_USER_BASED_SQL}),
relevant AS (SELECT *, unnest([1, 5, 10]) AS k FROM truth WHERE rating >= 4),
users AS (
    SELECT k, user_id, count(*) AS n_relevant, count(*) FILTER (rank <= k) AS hits
    FROM relevant LEFT JOIN lists USING (user_id, item_id) GROUP BY 1, 2
)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS precision_at_k,
       avg(hits / n_relevant) AS recall_at_k, avg((hits > 0)::INT) AS hit_rate,
       (SELECT count(DISTINCT item_id) FROM lists SEMI JOIN users USING (user_id) WHERE rank <= t.k)
           / (SELECT nullif(count(DISTINCT item_id), 0) FROM train) AS coverage
FROM (VALUES (1), (5), (10)) t(k) LEFT JOIN users USING (k)
GROUP BY t.k
"""

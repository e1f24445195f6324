"""DuckDB SQL equivalents of the queries in ``queries.neighborhood``."""

from tastemesh.queries.inputs_sql import (
    HOLDOUT_CTE,
    RATED_CTE,
    REQUESTED_CTE,
    build_correlations_cte,
    item_based,
    user_based,
)
from tastemesh.queries.similarity_sql import ITEM_OVERLAPS_CTE, candidates

USER_WEIGHTS_CTE = build_correlations_cte("weights", "train", "user", "item")
ITEM_WEIGHTS_CTE = build_correlations_cte("weights", "rated", "item", "user")
NEIGHBOR_ORDER_BY = "ORDER BY round(similarity, 9) DESC, neighbor_id"

LSH_PAIRS_CTE = f"""
interactions AS (SELECT user_id, item_id FROM rated), {ITEM_OVERLAPS_CTE}, {candidates(20)},
found AS (
    SELECT * FROM item_overlaps SEMI JOIN candidates USING (item_a, item_b) WHERE jaccard >= 0.5
)"""

ITEM_NEIGHBORS_CTE = f"""{ITEM_WEIGHTS_CTE},
neighbors AS (
    SELECT item_id, neighbor_id,
           (row_number() OVER (PARTITION BY item_id {NEIGHBOR_ORDER_BY}))::INT AS rank,
           similarity, n_shared
    FROM weights WHERE similarity > 0 AND n_shared >= 5 QUALIFY rank <= 20
)"""

TOP_TEN_SELECT = """
SELECT user_id, item_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS rank, score
FROM scored QUALIFY rank <= 10"""

CO_RATINGS_SQL = f"""
WITH {RATED_CTE}
SELECT a.item_id AS item_a, b.item_id AS item_b, user_id, a.rating AS rating_a, b.rating AS rating_b
FROM rated a JOIN rated b USING (user_id) WHERE a.item_id < b.item_id
"""

USER_SIMILARITY_SQL = f"""
WITH {HOLDOUT_CTE}, {USER_WEIGHTS_CTE}
SELECT user_id AS user_a, neighbor_id AS user_b, n_shared, own_mean AS mean_a,
       neighbor_mean AS mean_b, similarity
FROM weights WHERE user_id < neighbor_id AND n_shared >= 2
"""

ITEM_SIMILARITY_SQL = f"""
WITH {RATED_CTE}, {ITEM_WEIGHTS_CTE}
SELECT item_id AS item_a, neighbor_id AS item_b, n_shared, similarity
FROM weights WHERE item_id < neighbor_id
"""

ITEM_SIMILARITY_LSH_SQL = f"""
WITH {RATED_CTE}, {ITEM_WEIGHTS_CTE}, {LSH_PAIRS_CTE}
SELECT item_a, item_b, n_shared, similarity
FROM found JOIN weights ON item_id = item_a AND neighbor_id = item_b
"""

NEIGHBORS_SQL = f"""
WITH {RATED_CTE}, {ITEM_WEIGHTS_CTE}
SELECT item_id, neighbor_id, neighbor_mean, similarity, n_shared FROM weights WHERE similarity <> 0
"""

RANK_NEIGHBORS_SQL = f"""
WITH {HOLDOUT_CTE}, {USER_WEIGHTS_CTE}
SELECT user_id, neighbor_id, row_number() OVER (PARTITION BY user_id {NEIGHBOR_ORDER_BY}) AS rank,
       similarity, neighbor_mean
FROM weights WHERE similarity <> 0
"""

TOP_ITEM_NEIGHBORS_SQL = (
    f"WITH {RATED_CTE}, {ITEM_NEIGHBORS_CTE} SELECT * FROM neighbors"
)

PREDICT_USER_BASED_SQL = f"""
WITH {HOLDOUT_CTE}, {user_based("predicted", "train", "requested")} SELECT * FROM predicted
"""

PREDICT_USER_BASED_TOP_K_SQL = f"""
WITH {HOLDOUT_CTE}, {user_based("predicted", "train", "requested", k=20)}
SELECT * EXCLUDE (is_fallback) FROM predicted
"""

PREDICT_ITEM_BASED_SQL = f"""
WITH {RATED_CTE}, {REQUESTED_CTE}, {item_based("predicted", "rated")} SELECT * FROM predicted
"""

PREDICT_ITEM_BASED_LSH_SQL = f"""
WITH {RATED_CTE}, {REQUESTED_CTE}, {LSH_PAIRS_CTE}, {item_based("predicted", "rated", "found")}
SELECT * EXCLUDE (n_neighbors) FROM predicted
"""


def build_fallbacks_sql(method: str, ratings_table: str) -> str:
    """Build a query that selects a method's fallback predictions and the reason for each."""
    return f"""
SELECT '{method}' AS method, user_id, item_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM {ratings_table}) THEN 'unknown_user'
            WHEN item_id NOT IN (SELECT item_id FROM {ratings_table}) THEN 'unknown_item'
            ELSE 'no_neighbor' END AS reason
FROM {method} WHERE is_fallback"""


UNPREDICTABLE_PAIRS_SQL = f"""
WITH {HOLDOUT_CTE}, {user_based("user_based", "train", "requested")},
{item_based("item_based", "rated")}
{build_fallbacks_sql("user_based", "train")} UNION ALL {build_fallbacks_sql("item_based", "rated")}
"""

EXPLAIN_ITEM_PREDICTIONS_SQL = f"""
WITH {RATED_CTE}, {REQUESTED_CTE}, {item_based("predicted", "rated")},
shares AS (
    SELECT *, round(similarity * rating
                    / sum(abs(similarity)) OVER (PARTITION BY user_id, item_id), 9) AS contribution
    FROM predicted_evidence
)
SELECT user_id, item_id, neighbor_id,
       (row_number() OVER (PARTITION BY user_id, item_id
                           ORDER BY abs(contribution) DESC, neighbor_id))::INT AS rank,
       similarity, rating, contribution
FROM shares QUALIFY rank <= 3
"""

RECOMMEND_USER_BASED_SQL = f"""
WITH {HOLDOUT_CTE}, {USER_WEIGHTS_CTE},
neighbors AS (
    SELECT * FROM weights WHERE similarity > 0
    QUALIFY row_number() OVER (PARTITION BY user_id {NEIGHBOR_ORDER_BY}) <= 20
),
scored AS (
    SELECT n.user_id, r.item_id,
           round(min(mean_rating)
                 + sum(similarity * (r.rating - neighbor_mean)) / sum(similarity), 9) AS score
    FROM neighbors n
    JOIN (SELECT user_id, avg(rating) AS mean_rating FROM train GROUP BY 1) USING (user_id)
    JOIN train r ON r.user_id = neighbor_id
    ANTI JOIN train seen ON seen.user_id = n.user_id AND seen.item_id = r.item_id
    GROUP BY 1, 2
)
{TOP_TEN_SELECT}
"""

RECOMMEND_ITEM_BASED_SQL = f"""
WITH {RATED_CTE}, {ITEM_NEIGHBORS_CTE},
scored AS (
    SELECT r.user_id, neighbor_id AS item_id,
           round(sum(similarity * r.rating) / sum(similarity), 9) AS score
    FROM rated r JOIN neighbors USING (item_id)
    ANTI JOIN rated seen ON seen.user_id = r.user_id AND seen.item_id = neighbor_id
    GROUP BY 1, 2
)
{TOP_TEN_SELECT}
"""


def bias_sweep(sweep: int) -> str:
    """Build the CTEs that update the item biases and then the user biases for one iteration."""
    return f"""
items_{sweep} AS (
    SELECT item_id, sum(rating - (FROM mean) - user_bias) / (count(*) + 5) AS item_bias
    FROM train JOIN users_{sweep - 1} USING (user_id) GROUP BY 1
),
users_{sweep} AS (
    SELECT user_id, sum(rating - (FROM mean) - item_bias) / (count(*) + 5) AS user_bias
    FROM train JOIN items_{sweep} USING (item_id) GROUP BY 1
)"""


PREDICT_BIAS_BASELINE_SQL = f"""
WITH {HOLDOUT_CTE},
mean AS (SELECT avg(rating) FROM train),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS user_bias FROM train),
{",".join(map(bias_sweep, range(1, 11)))}
SELECT user_id, item_id, round(coalesce(u.user_bias, 0), 9) AS user_bias,
       round(coalesce(i.item_bias, 0), 9) AS item_bias,
       round((FROM mean) + coalesce(u.user_bias, 0) + coalesce(i.item_bias, 0), 9) AS prediction
FROM requested LEFT JOIN users_10 u USING (user_id) LEFT JOIN items_10 i USING (item_id)
"""

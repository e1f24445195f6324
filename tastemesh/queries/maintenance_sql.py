"""DuckDB reference SQL for ``queries.maintenance``, recomputing each result in full."""

from tastemesh.queries.inputs_sql import (
    LATEST_EVENTS_CTE,
    RATED_CTE,
    build_correlations_cte,
    build_overlaps_cte,
)

MERGED_CTE = f"""{RATED_CTE}, {LATEST_EVENTS_CTE},
applied AS (
    SELECT e.* FROM latest_events e LEFT JOIN rated r USING (user_id, item_id)
    WHERE r.rated_at IS NULL OR e.rated_at >= r.rated_at
),
merged AS (
    SELECT user_id, item_id, rating, rated_at, event_id FROM applied WHERE NOT withdrawn
    UNION ALL
    SELECT user_id, item_id, rating, rated_at, NULL
    FROM rated ANTI JOIN applied USING (user_id, item_id)
)"""

MERGE_RATING_EVENTS_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"

REFRESH_ITEM_SIMILARITY_SQL = f"""
WITH {MERGED_CTE}, {build_correlations_cte("weights", "merged", "item", "user")}
SELECT item_id AS item_a, neighbor_id AS item_b, n_shared, similarity
FROM weights WHERE item_id < neighbor_id AND n_shared >= 2
"""

SIMILAR_PAIR_CHANGES_SQL = f"""
WITH {MERGED_CTE}, {build_overlaps_cte("earlier", "rated")}, {build_overlaps_cte("later", "merged")},
compared AS (
    SELECT item_a, item_b, coalesce(earlier.jaccard, 0) AS jaccard_before,
           coalesce(later.jaccard, 0) AS jaccard_after
    FROM earlier FULL JOIN later USING (item_a, item_b)
)
SELECT item_a, item_b,
       CASE WHEN jaccard_before < 0.5 THEN 'added' WHEN jaccard_after < 0.5 THEN 'removed'
            ELSE 'shifted' END AS change,
       jaccard_before, jaccard_after
FROM compared
WHERE jaccard_before <> jaccard_after AND greatest(jaccard_before, jaccard_after) >= 0.5
"""

MERGE_ACCOUNTS_JOB_SQL = f"""
WITH RECURSIVE {RATED_CTE},
active AS (SELECT * FROM rated QUALIFY count(*) OVER (PARTITION BY user_id) >= 10),
{build_overlaps_cte("alike", "active", "user", "item")}, {build_correlations_cte("weights", "active", "user", "item")},
links AS (
    SELECT user_id, neighbor_id FROM weights JOIN alike
        ON user_a = least(user_id, neighbor_id) AND user_b = greatest(user_id, neighbor_id)
    WHERE n_shared >= 10 AND jaccard >= 0.5 AND round(similarity, 9) >= 0.5
),
reached AS (
    SELECT user_id, user_id AS origin FROM rated
    UNION SELECT neighbor_id, origin FROM reached JOIN links USING (user_id)
),
accounts AS (
    SELECT user_id, min(origin) AS account_id, count(*) OVER (PARTITION BY min(origin)) AS n_users
    FROM reached GROUP BY 1
)
SELECT account_id, item_id, rating, rated_at, user_id, n_users
FROM rated JOIN accounts USING (user_id)
QUALIFY row_number() OVER (
    PARTITION BY account_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC, user_id) = 1
"""

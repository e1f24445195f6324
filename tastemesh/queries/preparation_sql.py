"""DuckDB SQL equivalents of the queries in ``queries.preparation``."""

from tastemesh.queries.inputs_sql import (
    HOLDOUT_CTE,
    INTERACTIONS_CTE,
    RATED_CTE,
    build_parsed_lines_cte,
)

VALIDATE_INPUT_FILES_SQL = f"""
WITH {build_parsed_lines_cte("rating_files", "rating_lines", 3, True)},
{build_parsed_lines_cte("request_files", "request_lines", 2, True)},
{build_parsed_lines_cte("pair_files", "pair_lines", 2, False)},
lines AS (
    SELECT 'rating_lines' AS source, * FROM rating_files
    UNION ALL SELECT 'request_lines', * FROM request_files
    UNION ALL SELECT 'pair_lines', * FROM pair_files
)
SELECT source, file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status = 'short') AS n_short,
       count(*) FILTER (status = 'bad_id') AS n_bad_id,
       count(*) FILTER (status = 'bad_rating') AS n_bad_rating,
       count(*) FILTER (status = 'good') AS n_good,
       min(line_no) FILTER (status NOT IN ('header', 'good')) AS first_bad_line,
       first_bad_line IS NULL AS passes
FROM lines GROUP BY 1, 2
"""

CURRENT_RATINGS_SQL = f"WITH {RATED_CTE} SELECT * FROM rated"

INTERACTIONS_SQL = f"WITH {INTERACTIONS_CTE} SELECT * FROM interactions"

DEGREES_CTE = f"""{INTERACTIONS_CTE},
degrees AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n FROM interactions GROUP BY 2
    UNION ALL SELECT 'item', item_id, count(*) FROM interactions GROUP BY 2
)"""

ID_DICTIONARY_SQL = f"""
WITH {DEGREES_CTE}
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx FROM degrees
"""

UTILITY_MATRIX_SQL = f"""
WITH {INTERACTIONS_CTE},
cells AS (SELECT user_id, dense_rank() OVER (ORDER BY item_id) - 1 AS idx FROM interactions)
SELECT user_id, (SELECT max(idx) + 1 FROM cells) AS size, list(idx ORDER BY idx) AS item_idx
FROM cells GROUP BY 1
"""

HOLDOUT_TRUTH_SQL = f"WITH {HOLDOUT_CTE} SELECT * FROM truth"

HOLDOUT_TRAIN_SQL = f"WITH {HOLDOUT_CTE} SELECT * FROM train"

USER_PROFILES_SQL = f"""
WITH {RATED_CTE}
SELECT user_id, count(*) AS n_ratings,
       list(struct_pack(item_id, rating) ORDER BY item_id) AS profile
FROM rated GROUP BY 1
"""

ITEM_PROFILES_SQL = f"""
WITH {RATED_CTE},
placed AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_ratings,
           ((row_number() OVER (PARTITION BY item_id ORDER BY user_id) - 1) // 1000)::INT AS block
    FROM rated
)
SELECT item_id, block, n_ratings, list(struct_pack(user_id, rating) ORDER BY user_id) AS profile
FROM placed GROUP BY 1, 2, 3
"""

USER_MEANS_SQL = f"""
WITH {HOLDOUT_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY 1
"""

RATINGS_QUALITY_REPORT_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (user_id IS NULL OR item_id IS NULL) AS n_null_id,
       count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS n_no_rating,
       count(*) FILTER (isfinite(rating) AND rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))
           AS n_off_scale,
       count(*) FILTER (rated_at IS NULL) AS n_no_time,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n_repeats,
       (SELECT count(*) FROM (
            SELECT 1 FROM ratings
            WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
            GROUP BY user_id, item_id HAVING count(DISTINCT rating) > 1)) AS n_conflicts
FROM ratings
"""

ITEM_RATING_STATS_SQL = f"""
WITH {RATED_CTE}
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) / sum(count(*)) OVER () AS share,
       rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
FROM rated GROUP BY 1
"""

ACTIVITY_DISTRIBUTION_SQL = f"""
WITH {DEGREES_CTE}
SELECT side, (2 ** floor(log2(n)))::BIGINT AS level, count(*) AS n_ids, sum(n)::BIGINT AS n_ratings,
       sum(n * (n - 1) // 2)::BIGINT AS n_pairs, max(n) AS max_degree
FROM degrees GROUP BY 1, 2
"""

REQUEST_COVERAGE_SQL = f"""
WITH {HOLDOUT_CTE},
counted AS (
    SELECT *, (SELECT count(*) FROM train t WHERE t.user_id = q.user_id) AS n_user,
              (SELECT count(*) FROM train t WHERE t.item_id = q.item_id) AS n_item
    FROM requested q
)
SELECT user_id, item_id, n_user, n_item,
       CASE WHEN n_user = 0 AND n_item = 0 THEN 'cold_both' WHEN n_user = 0 THEN 'cold_user'
            WHEN n_item = 0 THEN 'cold_item' ELSE 'warm' END AS status,
       rating IS NOT NULL AS has_truth
FROM counted LEFT JOIN truth USING (user_id, item_id)
"""

DENSE_CORE_SQL = f"""
WITH RECURSIVE {RATED_CTE},
passes AS (
    SELECT 0 AS pass, user_id, item_id, rating, count(*) OVER (PARTITION BY user_id) AS n_user,
           count(*) OVER (PARTITION BY item_id) AS n_item
    FROM rated
    UNION ALL
    SELECT pass + 1, user_id, item_id, rating, count(*) OVER (PARTITION BY user_id),
           count(*) OVER (PARTITION BY item_id)
    FROM (SELECT *, min(least(n_user, n_item)) OVER () AS fewest FROM passes)
    WHERE fewest < 5 AND least(n_user, n_item) >= 5
)
SELECT user_id, item_id, rating, n_user, n_item FROM passes
QUALIFY min(least(n_user, n_item)) OVER (PARTITION BY pass) >= 5
"""

"""DuckDB SQL batch queries that compute the final results of ``queries.streams``."""

from tastemesh.queries.inputs_sql import (
    LATEST_EVENTS_CTE,
    RATED_CTE,
    SCORE_MEASURES,
    user_based,
)
from tastemesh.queries.neighborhood_sql import PREDICT_ITEM_BASED_SQL
from tastemesh.queries.similarity_sql import MINHASH_SIGNATURES_SQL

STREAM_USER_MEANS_SQL = f"""
WITH {LATEST_EVENTS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM latest_events WHERE NOT withdrawn GROUP BY 1
"""

STREAM_ITEM_ACTIVITY_SQL = """
SELECT item_id, make_timestamp(epoch_us(rated_at))::DATE AS rated_on, count(*) AS n_events,
       count(*) FILTER (withdrawn) AS n_withdrawn,
       count(*) FILTER (epoch(received_at) - epoch(rated_at) > 3600) AS n_late,
       avg(rating) FILTER (NOT withdrawn AND isfinite(rating)) AS mean_rating
FROM (SELECT DISTINCT ON (event_id) * FROM rating_events)
WHERE item_id IS NOT NULL AND rated_at IS NOT NULL
GROUP BY 1, 2
"""

STREAM_MINHASH_SIGNATURES_SQL = MINHASH_SIGNATURES_SQL

STREAM_SCORE_REQUESTS_SQL = (
    f"SELECT * EXCLUDE (n_neighbors) FROM ({PREDICT_ITEM_BASED_SQL})"
)

STREAM_ERROR_MONITOR_SQL = f"""
WITH {RATED_CTE},
arrived AS (
    SELECT DISTINCT ON (event_id) * FROM rating_events
    WHERE NOT withdrawn AND user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
),
asked AS (SELECT DISTINCT user_id, item_id FROM arrived),
{user_based("predicted", "rated", "asked")}
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, {SCORE_MEASURES}
FROM arrived JOIN predicted USING (user_id, item_id)
GROUP BY 1 HAVING n_scored > 0
"""

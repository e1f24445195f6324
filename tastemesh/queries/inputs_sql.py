"""Common table expressions (CTEs) shared by the other SQL modules.

The SQL computes each result in the most direct way, with plain self-joins, windows and DuckDB's
built-in ``corr``. It uses none of the Spark plans' optimizations and is meant for small datasets.
"""

INTERACTIONS_CTE = """
interactions AS (
    SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)"""

RATED_CTE = """
rated AS (
    SELECT user_id, item_id, rating, rated_at,
           count(*) OVER (PARTITION BY user_id, item_id) AS n_rows
    FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""

REQUESTED_CTE = """
requested AS (
    SELECT DISTINCT user_id, item_id FROM requests WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)"""

TRAIN_AND_TRUTH_CTE = """
train AS (SELECT user_id, item_id, rating FROM rated ANTI JOIN requested USING (user_id, item_id)),
truth AS (SELECT user_id, item_id, rating FROM rated SEMI JOIN requested USING (user_id, item_id))
"""

HOLDOUT_CTE = f"{RATED_CTE}, {REQUESTED_CTE}, {TRAIN_AND_TRUTH_CTE}"

LATEST_EVENTS_CTE = """
latest_events AS (
    SELECT * FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND (withdrawn OR isfinite(rating))
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1
)"""

ERROR = "round(abs(prediction - rating), 9)"
RMSE_EXPR = f"sqrt(avg({ERROR} ** 2))"
COUNT_MEASURES = (
    "count(prediction) AS n_scored, count(*) FILTER (is_fallback) AS n_fallback"
)
SCORE_MEASURES = f"{COUNT_MEASURES}, {RMSE_EXPR} AS rmse"


def build_parsed_lines_cte(
    name: str, table: str, n_fields: int, has_header: bool
) -> str:
    """Build a CTE that parses CSV lines into ``first_id``, ``second_id``, ``rating`` and ``status``."""

    def parse_field(position: int, pattern: str, data_type: str) -> str:
        text = f"split_part(line_text, ',', {position})"
        value = f"regexp_extract({text}, '^[[:space:]]*({pattern})[[:space:]]*$', 1)"
        return f"try_cast({value} AS {data_type})"

    int_regex = "[+-]?[0-9]+"
    decimal_regex = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"""
{name} AS (
    SELECT file_name, line_no,
           {parse_field(1, int_regex, "BIGINT")} AS first_id,
           {parse_field(2, int_regex, "BIGINT")} AS second_id,
           {parse_field(3, decimal_regex, "DOUBLE")} AS rating,
           max(line_text) FILTER (line_no = 1) OVER (PARTITION BY file_name) AS first_line,
           CASE WHEN {has_header} AND line_text = first_line THEN 'header'
                WHEN len(string_split(line_text, ',')) < {n_fields} THEN 'short'
                WHEN first_id IS NULL OR second_id IS NULL THEN 'bad_id'
                WHEN {n_fields} = 3 AND NOT coalesce(isfinite(rating), false) THEN 'bad_rating'
                ELSE 'good' END AS status
    FROM {table}
)"""


def build_overlaps_cte(
    name: str, pairs: str, entity: str = "item", join_entity: str = "user"
) -> str:
    """Build CTEs for the intersection size, union size and Jaccard similarity of co-occurring ids."""
    return f"""
{name}_sized AS (SELECT *, count(*) OVER (PARTITION BY {entity}_id) AS size FROM {pairs}),
{name} AS (
    SELECT a.{entity}_id AS {entity}_a, b.{entity}_id AS {entity}_b, count(*) AS n_intersection,
           min(a.size + b.size) - count(*) AS n_union, n_intersection / n_union AS jaccard
    FROM {name}_sized a JOIN {name}_sized b USING ({join_entity}_id)
    WHERE a.{entity}_id < b.{entity}_id
    GROUP BY 1, 2
)"""


def build_correlations_cte(
    name: str, ratings: str, entity: str, join_entity: str
) -> str:
    """Build a CTE for the Pearson correlation of each pair of co-occurring ids, in both directions."""
    return f"""
{name} AS (
    SELECT a.{entity}_id, b.{entity}_id AS neighbor_id, count(*) AS n_shared,
           avg(a.rating) AS own_mean, avg(b.rating) AS neighbor_mean,
           CASE WHEN min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
                     AND abs(corr(a.rating, b.rating)) >= 1e-9
                THEN corr(a.rating, b.rating) ELSE 0 END AS similarity
    FROM {ratings} a JOIN {ratings} b USING ({join_entity}_id)
    WHERE a.{entity}_id <> b.{entity}_id
    GROUP BY 1, 2
)"""


def user_based(name: str, train: str, requested: str, k: int | None = None) -> str:
    """Build CTEs for user-based predictions of the requested pairs, from all or top-``k`` neighbors."""
    top_k_filter = f"""QUALIFY row_number() OVER (
        PARTITION BY q.user_id, q.item_id ORDER BY round(similarity, 9) DESC, neighbor_id) <= {k}"""
    return f"""
{build_correlations_cte(f"{name}_weights", train, "user", "item")},
{name}_evidence AS (
    SELECT q.user_id, q.item_id, similarity, r.rating - neighbor_mean AS deviation
    FROM {requested} q
    JOIN {name}_weights w ON w.user_id = q.user_id AND similarity <> 0
    JOIN {train} r ON r.user_id = neighbor_id AND r.item_id = q.item_id
    {top_k_filter if k else ""}
),
{name} AS (
    SELECT user_id, item_id,
           round(coalesce(min(mean_rating), (SELECT avg(rating) FROM {train}))
                 + coalesce(sum(similarity * deviation) / sum(abs(similarity)), 0), 9)
               AS prediction,
           count(similarity) AS n_neighbors, count(similarity) = 0 AS is_fallback
    FROM {requested}
    LEFT JOIN (SELECT user_id, avg(rating) AS mean_rating FROM {train} GROUP BY 1) USING (user_id)
    LEFT JOIN {name}_evidence USING (user_id, item_id)
    GROUP BY 1, 2
)"""


def item_based(name: str, ratings: str, allowed_pairs: str | None = None) -> str:
    """Build CTEs for item-based predictions of the requested pairs, from all or allowed item pairs."""
    pair_filter = f"""SEMI JOIN {allowed_pairs}
        ON item_a = least(q.item_id, neighbor_id) AND item_b = greatest(q.item_id, neighbor_id)"""
    return f"""
{build_correlations_cte(f"{name}_weights", ratings, "item", "user")},
{name}_evidence AS (
    SELECT q.user_id, q.item_id, neighbor_id, similarity, r.rating
    FROM requested q
    JOIN {name}_weights w ON w.item_id = q.item_id AND similarity <> 0
    JOIN {ratings} r ON r.user_id = q.user_id AND r.item_id = neighbor_id
    {pair_filter if allowed_pairs else ""}
),
{name} AS (
    SELECT user_id, item_id,
           round(coalesce(sum(similarity * rating) / sum(abs(similarity)), 0), 9) AS prediction,
           count(similarity) AS n_neighbors, count(similarity) = 0 AS is_fallback
    FROM requested LEFT JOIN {name}_evidence USING (user_id, item_id)
    GROUP BY 1, 2
)"""

"""DuckDB SQL equivalents of the queries in ``queries.similarity``."""

from tastemesh.queries.inputs_sql import INTERACTIONS_CTE, build_overlaps_cte

ITEM_OVERLAPS_CTE = build_overlaps_cte("item_overlaps", "interactions")

MINHASH_SIGNATURES_CTE = """
hashes AS (
    SELECT k, 1 + ('0x' || md5('42:a:' || k)[:8])::BIGINT % 2147483646 AS a,
           ('0x' || md5('42:b:' || k)[:8])::BIGINT % 2147483647 AS b
    FROM range(40) t(k)
),
minima AS (
    SELECT item_id, k,
           min(((a::HUGEINT * user_id + b) % 2147483647 + 2147483647) % 2147483647)::BIGINT AS value
    FROM (SELECT *, unnest(range(40)) AS k FROM interactions) JOIN hashes USING (k)
    GROUP BY 1, 2
),
signatures AS (SELECT item_id, list(value ORDER BY k) AS signature FROM minima GROUP BY 1)"""

LISTED_PAIRS_CTE = """
listed AS (
    SELECT DISTINCT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b
    FROM judged_pairs WHERE item_a <> item_b
)"""


def candidates(*band_counts: int) -> str:
    """Build the CTEs for the LSH buckets and candidate pairs at each of ``band_counts``."""
    return f"""{MINHASH_SIGNATURES_CTE},
buckets AS (
    SELECT bands, item_id, (k // (40 // bands))::INT AS band, list(value ORDER BY k) AS band_key
    FROM (SELECT *, unnest({list(band_counts)}) AS bands FROM minima)
    GROUP BY 1, 2, 3
),
candidates AS (
    SELECT bands, a.item_id AS item_a, b.item_id AS item_b, count(*)::INT AS n_bands
    FROM buckets a JOIN buckets b USING (bands, band, band_key)
    WHERE a.item_id < b.item_id
    GROUP BY 1, 2, 3
)"""


MINHASH_SIGNATURES_SQL = (
    f"WITH {INTERACTIONS_CTE}, {MINHASH_SIGNATURES_CTE} SELECT * FROM signatures"
)

LSH_BANDS_SQL = f"""
WITH {INTERACTIONS_CTE}, {candidates(20)}
SELECT item_id, band, band_key, count(*) OVER (PARTITION BY band, band_key) AS bucket_size
FROM buckets
"""

LSH_CANDIDATES_SQL = f"""
WITH {INTERACTIONS_CTE}, {candidates(20)} SELECT item_a, item_b, n_bands FROM candidates
"""

PAIR_JACCARD_SQL = (
    f"WITH {INTERACTIONS_CTE}, {ITEM_OVERLAPS_CTE} SELECT * FROM item_overlaps"
)

LISTED_PAIR_JACCARD_SQL = f"""
WITH {INTERACTIONS_CTE}, {LISTED_PAIRS_CTE},
raters AS (
    SELECT item_a, item_b, user_id, count(*) AS n_items
    FROM (SELECT *, unnest([item_a, item_b]) AS item_id FROM listed)
    LEFT JOIN interactions USING (item_id)
    GROUP BY 1, 2, 3
)
SELECT item_a, item_b, count(user_id) FILTER (n_items = 2) AS n_intersection,
       count(user_id) AS n_union, n_intersection / nullif(n_union, 0) AS jaccard
FROM raters GROUP BY 1, 2
"""

SIMILAR_ITEMS_SQL = f"""
WITH {INTERACTIONS_CTE}, {ITEM_OVERLAPS_CTE}, {candidates(20)}
SELECT * FROM item_overlaps SEMI JOIN candidates USING (item_a, item_b) WHERE jaccard >= 0.5
"""

SIMILAR_ITEMS_EXACT_SQL = f"""
WITH {INTERACTIONS_CTE}, {ITEM_OVERLAPS_CTE}
SELECT item_a, item_b, jaccard FROM item_overlaps WHERE jaccard >= 0.5
"""

ESTIMATE_PAIR_JACCARD_SQL = f"""
WITH {INTERACTIONS_CTE}, {MINHASH_SIGNATURES_CTE}, {LISTED_PAIRS_CTE}
SELECT item_a, item_b, avg((a.value = b.value)::INT) AS estimate
FROM listed JOIN minima a ON a.item_id = item_a JOIN minima b ON b.item_id = item_b AND a.k = b.k
GROUP BY 1, 2
"""

PAIR_PRECISION_RECALL_SQL = f"""
WITH {INTERACTIONS_CTE}, {ITEM_OVERLAPS_CTE}, {LISTED_PAIRS_CTE},
found AS (
    SELECT 100 * n_intersection // n_union AS pct, listed.item_a IS NOT NULL AS is_listed
    FROM item_overlaps LEFT JOIN listed USING (item_a, item_b)
),
counted AS (
    SELECT threshold_pct::INT AS threshold_pct, count(*) FILTER (is_listed) AS tp,
           count(*) FILTER (NOT is_listed) AS fp, (SELECT count(*) FROM listed) - tp AS fn
    FROM range(30, 100, 10) t(threshold_pct) LEFT JOIN found ON pct >= threshold_pct
    GROUP BY 1
)
SELECT *, tp / nullif(tp + fp, 0) AS pair_precision, tp / nullif(tp + fn, 0) AS pair_recall
FROM counted
"""

LSH_BAND_SWEEP_SQL = f"""
WITH {INTERACTIONS_CTE}, {ITEM_OVERLAPS_CTE}, {candidates(40, 20, 10, 8, 5)},
counted AS (
    SELECT bands, count(item_a) AS n_candidates,
           (SELECT count(*) FROM item_overlaps WHERE jaccard >= 0.5) AS n_true,
           count(*) FILTER (jaccard >= 0.5) AS n_found
    FROM (SELECT unnest([40, 20, 10, 8, 5]) AS bands)
    LEFT JOIN candidates USING (bands) LEFT JOIN item_overlaps USING (item_a, item_b)
    GROUP BY 1
)
SELECT *, n_found / nullif(n_true, 0) AS pair_recall FROM counted
"""

LSH_RECALL_CURVE_SQL = f"""
WITH {INTERACTIONS_CTE}, {ITEM_OVERLAPS_CTE}, {candidates(20)}
SELECT (10 * n_intersection // n_union)::INT AS level, count(*) AS n_pairs,
       count(n_bands) AS n_candidates, n_candidates / n_pairs AS observed,
       avg(1 - (1 - jaccard ** 2) ** 20) AS expected
FROM item_overlaps LEFT JOIN candidates USING (item_a, item_b)
GROUP BY 1
"""

TOP_SIMILAR_ITEMS_SQL = f"""
WITH {INTERACTIONS_CTE}, {ITEM_OVERLAPS_CTE},
directed AS (
    SELECT item_a AS item_id, item_b AS neighbor_id, jaccard FROM item_overlaps
    UNION ALL SELECT item_b, item_a, jaccard FROM item_overlaps
)
SELECT item_id, neighbor_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY jaccard DESC, neighbor_id))::INT AS rank,
       jaccard
FROM directed QUALIFY rank <= 10
"""

SIMILAR_USERS_SQL = f"""
WITH {INTERACTIONS_CTE},
active AS (SELECT * FROM interactions QUALIFY count(*) OVER (PARTITION BY user_id) >= 5),
{build_overlaps_cte("user_overlaps", "active", "user", "item")}
SELECT * FROM user_overlaps WHERE jaccard >= 0.5
"""

IDENTICAL_AUDIENCES_SQL = f"""
WITH {INTERACTIONS_CTE},
audiences AS (SELECT item_id, list(user_id ORDER BY user_id) AS raters FROM interactions GROUP BY 1)
SELECT item_id, min(item_id) OVER (PARTITION BY raters) AS group_id,
       count(*) OVER (PARTITION BY raters) AS group_size, len(raters) AS n_raters
FROM audiences QUALIFY group_size > 1
"""

SIMILAR_ITEM_CLUSTERS_SQL = f"""
WITH RECURSIVE {INTERACTIONS_CTE}, {ITEM_OVERLAPS_CTE},
links AS (
    SELECT unnest([item_a, item_b]) AS item_id, unnest([item_b, item_a]) AS other_id
    FROM item_overlaps WHERE jaccard >= 0.5
),
reached AS (
    SELECT item_id, item_id AS origin FROM links
    UNION SELECT other_id, origin FROM reached JOIN links USING (item_id) WHERE origin < other_id
)
SELECT item_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY 1
"""

ASSOCIATION_RULES_JOB_SQL = f"""
WITH {INTERACTIONS_CTE},
frequent AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_raters
    FROM interactions QUALIFY n_raters >= 10
),
conditions AS (
    SELECT user_id, a.item_id AS item_a, b.item_id AS item_b,
           count(*) OVER (PARTITION BY a.item_id, b.item_id) AS n_condition
    FROM frequent a JOIN frequent b USING (user_id)
    WHERE a.item_id <= b.item_id QUALIFY n_condition >= 10
)
SELECT item_a, item_b, item_id AS then_item, n_condition, count(*) AS support,
       support / n_condition AS confidence,
       confidence / (n_raters / (SELECT count(DISTINCT user_id) FROM interactions)) AS lift
FROM conditions JOIN frequent USING (user_id)
WHERE item_id NOT IN (item_a, item_b)
GROUP BY item_a, item_b, item_id, n_condition, n_raters
HAVING support >= 10 AND confidence >= 0.5
"""

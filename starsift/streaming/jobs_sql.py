"""DuckDB SQL that computes the streaming recommender's final output from the full feed."""

from starsift.plans.shop_sql import CLEAN_FEED, RATED_REVIEWS
from starsift.plans.similarity_sql import top_pairs_sql, cosine_similarity_sql

_PRODUCT_VECTORS = f"""
SELECT parent_asin, user_id AS term,
    sum(rating) / nullif(sqrt(sum(sum(rating) ** 2) OVER (PARTITION BY parent_asin)), 0) AS weight
FROM ({RATED_REVIEWS}) GROUP BY parent_asin, user_id
"""

STREAM_RECOMMENDATIONS = f"""
WITH history AS (
    SELECT user_id, parent_asin FROM ({RATED_REVIEWS})
    UNION ALL SELECT user_id, parent_asin FROM ({CLEAN_FEED}) WHERE user_id IS NOT NULL AND rating IS NOT NULL
), offers AS (
    SELECT user_id, neighbour AS parent_asin, 'model' AS source, sum(score) AS score
    FROM (SELECT DISTINCT * FROM history QUALIFY count(*) OVER (PARTITION BY user_id) >= 3)
    JOIN ({top_pairs_sql(cosine_similarity_sql(_PRODUCT_VECTORS, _PRODUCT_VECTORS), "parent_asin", 50)}) USING (parent_asin)
    GROUP BY user_id, neighbour
    UNION ALL
    SELECT user_id, parent_asin, 'popularity', score FROM (SELECT DISTINCT user_id FROM history),
        (SELECT parent_asin, avg(rating) * ln(1 + count(*)) AS score FROM ({RATED_REVIEWS}) GROUP BY parent_asin)
), unseen AS (
    FROM offers ANTI JOIN history USING (user_id, parent_asin)
    QUALIFY row_number() OVER (PARTITION BY user_id, parent_asin ORDER BY source) = 1
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY source, round(score, 9) DESC, parent_asin)::INT AS rank,
    parent_asin, source
FROM unseen QUALIFY rank <= 10
"""

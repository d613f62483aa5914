"""DuckDB reference queries for the serving jobs, built on the results for all products and users."""

from starsift.plans import catalogue_sql, recommendation_sql
from starsift.plans.shop_sql import CLEAN_PRODUCTS

SERVE_CATALOGUE_REQUESTS = f"""
SELECT question, lookup_id AS request_id, position::BIGINT AS position, parent_asin, title, description, text, rating,
    ts, n
FROM (
    SELECT 'info' AS question, 1 AS position, * FROM ({catalogue_sql.PRODUCT_LOOKUP})
    UNION ALL BY NAME
    SELECT 'recent' AS question, lookup_id, rank AS position, parent_asin, title, text, rating, ts
    FROM lookups JOIN ({catalogue_sql.RECENT_REVIEWS}) USING (parent_asin)
    UNION ALL BY NAME
    SELECT 'history' AS question, * FROM ({catalogue_sql.USER_REVIEW_HISTORY})
    UNION ALL BY NAME
    SELECT 'stats' AS question, lookup_id, 1 AS position, parent_asin, avg_rating AS rating, n_reviews AS n
    FROM ({catalogue_sql.PRODUCT_RATING_STATS})
    UNION ALL BY NAME
    SELECT 'breakdown' AS question, lookup_id, parent_asin, rating, n_reviews AS n,
        row_number() OVER (PARTITION BY lookup_id ORDER BY rating NULLS FIRST) AS position
    FROM lookups JOIN ({catalogue_sql.PRODUCT_RATING_BREAKDOWN}) USING (parent_asin)
    UNION ALL BY NAME
    SELECT 'search' AS question, term_id AS lookup_id, parent_asin, title,
        row_number() OVER (PARTITION BY term_id ORDER BY parent_asin) AS position
    FROM ({catalogue_sql.KEYWORD_SEARCH_BATCH}) JOIN ({CLEAN_PRODUCTS}) USING (parent_asin)
)
"""

SERVE_RECOMMENDATION_REQUESTS = f"""
SELECT lookup_id, method, rank, lists.parent_asin, score
FROM lookups JOIN (
    SELECT 'popularity' AS method, * FROM ({recommendation_sql.REC_POPULARITY})
    UNION ALL SELECT 'item_knn', * FROM ({recommendation_sql.REC_ITEM_KNN})
    UNION ALL SELECT 'user_knn', * FROM ({recommendation_sql.REC_USER_KNN})
    UNION ALL SELECT 'content_tfidf', * EXCLUDE best_rank FROM ({recommendation_sql.REC_CONTENT})
) lists USING (user_id)
UNION ALL
SELECT lookup_id, 'popularity', rank::INT, best.parent_asin, score
FROM lookups, ({recommendation_sql.POPULARITY_RANKING}) best
WHERE rank <= 10 AND user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ({recommendation_sql.TRAIN}))
UNION ALL
SELECT lookup_id, 'similar_items', rank, neighbour, score
FROM lookups JOIN ({recommendation_sql.CONTENT_NEIGHBOURS}) USING (parent_asin) WHERE rank <= 50
"""

"""DuckDB reference queries for the table-building jobs."""

from starsift.plans.shop_sql import (
    CLEAN_PRODUCTS,
    CLEAN_REVIEWS,
    RATED_REVIEWS,
    product_features_sql,
    user_features_sql,
)

PRODUCT_FEATURES = product_features_sql(CLEAN_PRODUCTS, CLEAN_REVIEWS)

USER_FEATURES = user_features_sql(CLEAN_REVIEWS)

FIRST_REVIEWS_SUBSET = """
SELECT line_no, position, user_id, parent_asin,
    (SELECT min(p.line_no) FROM products p WHERE p.parent_asin = r.parent_asin) AS listing_line_no
FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS position FROM reviews) r
WHERE position <= 100000 AND parent_asin IS NOT NULL
"""

INTERACTION_MATRIX = f"""
SELECT user_id, parent_asin, count(*) AS n_reviews, sum(rating) AS rating_sum, avg(rating) AS rating_mean
FROM ({RATED_REVIEWS}) GROUP BY ALL
"""

LOAD_QUERY_TABLES = f"""
SELECT 'reviews' AS table_name, count(*) AS n_rows, count(DISTINCT parent_asin) AS n_products,
    coalesce(sum(length(title)), 0)::BIGINT AS title_chars, count(DISTINCT user_id) AS n_users,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM ({CLEAN_REVIEWS})
UNION ALL
SELECT 'products', count(*), count(DISTINCT parent_asin), coalesce(sum(length(title)), 0)::BIGINT, NULL, NULL, NULL
FROM ({CLEAN_PRODUCTS})
"""

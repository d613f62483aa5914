"""DuckDB reference queries for the catalogue jobs."""

from starsift.plans.shop_sql import CLEAN_PRODUCTS, CLEAN_REVIEWS

_ORDER_BY_NEWEST = "ORDER BY ts DESC NULLS LAST, line_no DESC"

PRODUCT_LOOKUP = f"""
SELECT lookup_id, parent_asin, title, description FROM lookups JOIN ({CLEAN_PRODUCTS}) USING (parent_asin)
"""

PRODUCT_RATING_STATS = f"""
SELECT lookup_id, parent_asin, count(line_no) AS n_reviews, avg(rating) AS avg_rating
FROM lookups LEFT JOIN ({CLEAN_REVIEWS}) USING (parent_asin) GROUP BY ALL
"""

USER_REVIEW_HISTORY = f"""
SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id {_ORDER_BY_NEWEST}) AS position,
    user_id, line_no, r.parent_asin, rating, ts
FROM lookups JOIN ({CLEAN_REVIEWS}) r USING (user_id)
"""

RECENT_REVIEWS = f"""
SELECT parent_asin, row_number() OVER (PARTITION BY parent_asin {_ORDER_BY_NEWEST})::INT AS rank,
    line_no, rating, title, text, ts
FROM ({CLEAN_REVIEWS}) QUALIFY rank <= 5
"""

PRODUCT_RATING_BREAKDOWN = f"SELECT parent_asin, rating, count(*) AS n_reviews FROM ({CLEAN_REVIEWS}) GROUP BY ALL"

KEYWORD_SEARCH = f"""
SELECT parent_asin, title, contains(lower(title), 'headphone') AS in_title,
    len(list_filter(description, lambda part: contains(lower(part), 'headphone'))) > 0 AS in_description
FROM ({CLEAN_PRODUCTS}) WHERE in_title OR in_description
"""

KEYWORD_SEARCH_BATCH = f"""
SELECT term_id, parent_asin, contains(lower(title), lower(keyword)) AS in_title,
    contains(lower(coalesce(array_to_string(description, ' '), '')), lower(keyword)) AS in_description
FROM search_terms, ({CLEAN_PRODUCTS}) WHERE in_title OR in_description
"""

CATALOGUE_QUERY_SUITE = f"""
WITH clean AS ({CLEAN_REVIEWS}),
of_product AS (SELECT * FROM clean WHERE parent_asin = (SELECT parent_asin FROM clean ORDER BY line_no LIMIT 1)),
of_user AS (
    SELECT * FROM clean WHERE user_id = (SELECT user_id FROM clean WHERE user_id IS NOT NULL ORDER BY line_no LIMIT 1)
)
SELECT 'recent' AS question, row_number() OVER ({_ORDER_BY_NEWEST}) AS position, parent_asin, title, rating, ts,
    NULL::BIGINT AS n
FROM of_product QUALIFY position <= 5
UNION ALL
SELECT 'info', 1, parent_asin, title, NULL, NULL, NULL FROM ({CLEAN_PRODUCTS}) SEMI JOIN of_product USING (parent_asin)
UNION ALL
SELECT 'search', row_number() OVER (ORDER BY parent_asin), parent_asin, title, NULL, NULL, NULL FROM ({KEYWORD_SEARCH})
UNION ALL
SELECT 'history', row_number() OVER ({_ORDER_BY_NEWEST}), parent_asin, NULL, rating, ts, NULL FROM of_user
UNION ALL
SELECT 'stats', 1, parent_asin, NULL, avg(rating), NULL, count(*) FROM of_product GROUP BY parent_asin
UNION ALL
SELECT 'breakdown', row_number() OVER (ORDER BY rating NULLS FIRST), parent_asin, NULL, rating, NULL, count(*)
FROM of_product GROUP BY parent_asin, rating
"""

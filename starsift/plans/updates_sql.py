"""DuckDB reference queries for the incremental update jobs, recomputing each table from its full input."""

from starsift.plans.shop_sql import (
    CLEAN_FEED,
    CLEAN_PRODUCTS,
    CLEAN_REVIEWS,
    NEWER_PRODUCTS,
    clean_products_sql,
    product_features_sql,
)
from starsift.plans.similarity_sql import top_pairs_sql, cosine_similarity_sql
from starsift.plans.text_sql import SHORT_TEXT, tfidf_sql, tokenise_sql, vocabulary_sql

_ALL_REVIEWS = f"""
SELECT parent_asin, rating, helpful_vote FROM ({CLEAN_REVIEWS})
UNION ALL SELECT parent_asin, rating, helpful_vote FROM ({CLEAN_FEED})
"""

MERGE_PRODUCT_FEATURES = f"""
SELECT *, CASE WHEN parent_asin NOT IN (SELECT parent_asin FROM ({CLEAN_FEED})) THEN 'unchanged'
    WHEN parent_asin IN (SELECT parent_asin FROM reviews) THEN 'updated' ELSE 'inserted' END AS status
FROM ({product_features_sql(clean_products_sql("products", f"({_ALL_REVIEWS})"), _ALL_REVIEWS)})
"""

UPSERT_CATALOGUE = f"""
WITH known AS (SELECT * EXCLUDE line_no FROM ({CLEAN_PRODUCTS})), incoming AS ({NEWER_PRODUCTS})
SELECT *, if(parent_asin IN (SELECT parent_asin FROM known), 'replaced', 'inserted') AS status FROM incoming
UNION ALL SELECT *, 'kept' FROM known ANTI JOIN incoming USING (parent_asin)
"""

_INITIAL_VOCABULARY = vocabulary_sql(
    tokenise_sql(CLEAN_PRODUCTS, SHORT_TEXT), "tokens || pairs", 50_000
)
_MERGED_VECTORS = tfidf_sql(
    tokenise_sql(UPSERT_CATALOGUE, SHORT_TEXT), "tokens || pairs", _INITIAL_VOCABULARY
)

MERGE_CONTENT_MODEL = top_pairs_sql(
    cosine_similarity_sql(_MERGED_VECTORS, _MERGED_VECTORS), "parent_asin", 100
)

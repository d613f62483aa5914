"""DuckDB reference queries for the deterministic evaluation jobs."""

from starsift.plans.recommendation_sql import (
    COLD_START_FLAGS,
    PREDICT_ITEM_KNN,
    PREDICT_USER_KNN,
    REC_ROUTED,
    TEST,
    backfill_with_popular_sql,
    item_knn_lists,
    user_knn_lists,
)

EVAL_PER_USER = f"""
SELECT user_id, method, parent_asin, rank AS hit_rank, (rank IS NOT NULL)::DOUBLE AS hit10, hit10 / 10 AS p10,
    coalesce(1 / log2(rank + 1), 0) AS ndcg10
FROM (SELECT *, unnest(['popularity', 'item_knn', 'user_knn', 'content_tfidf']) AS method FROM ({TEST}))
LEFT JOIN ({REC_ROUTED}) USING (user_id, method, parent_asin)
"""

EVAL_RANKING_SLICES = f"""
SELECT slice, method, count(*) AS n, avg(hit10) AS hit10, avg(p10) AS p10, avg(ndcg10) AS ndcg10
FROM ({EVAL_PER_USER}) JOIN ({COLD_START_FLAGS}) USING (user_id),
    unnest(['all', 'cold_user', 'cold_item']) slices(slice)
WHERE CASE slice WHEN 'cold_user' THEN cold_user WHEN 'cold_item' THEN cold_item ELSE true END GROUP BY slice, method
"""

EVAL_RATING_ERRORS = f"""
SELECT method, count(*) AS n, sqrt(avg((predicted - actual) ** 2)) AS rmse, avg(abs(predicted - actual)) AS mae
FROM (SELECT 'item_knn' AS method, * FROM ({PREDICT_ITEM_KNN}) UNION ALL SELECT 'user_knn', * FROM ({PREDICT_USER_KNN}))
GROUP BY method
"""

TUNE_NEIGHBOURHOOD_SIZE = " UNION ALL ".join(
    f"""
    SELECT {size} AS knn_k, '{method}' AS method, count(*) AS n, count(rank) / count(*) AS hit10,
        avg(coalesce(1 / log2(rank + 1), 0)) AS ndcg10
    FROM ({TEST}) LEFT JOIN ({backfill_with_popular_sql(build_query(size))}) USING (user_id, parent_asin) HAVING count(*) > 0
    """
    for size in (20, 50, 100)
    for method, build_query in (
        ("item_knn", item_knn_lists),
        ("user_knn", user_knn_lists),
    )
)

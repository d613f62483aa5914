"""DuckDB reference query for the stored recommenders, reusing the offline evaluation SQL with no holdout."""

from starsift.plans import recommendation_sql as offline
from starsift.plans.shop_sql import RATED_REVIEWS

_TRAIN = f"""
SELECT user_id, parent_asin, rating,
    row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, line_no DESC) AS age
FROM ({RATED_REVIEWS})
"""
_USERS = "SELECT user_id, count(*) AS user_reviews FROM train GROUP BY user_id"
_PAIRS = "SELECT DISTINCT user_id, parent_asin, 0 AS rating FROM lookups SEMI JOIN train USING (user_id)"


def _rewrite_for_all_reviews(query: str, test_query: str) -> str:
    return query.replace(offline.TRAIN, "FROM train").replace(offline.TEST, test_query)


def _lists(name: str, query: str) -> str:
    return f"""by_{name} AS MATERIALIZED (
        SELECT user_id, list(parent_asin ORDER BY rank) AS {name} FROM ({_rewrite_for_all_reviews(query, _USERS)}) GROUP BY 1
    )"""


def _predicted_ratings_cte(name: str, query: str) -> str:
    return f"""by_{name} AS MATERIALIZED (
        SELECT user_id, parent_asin, predicted AS {name} FROM ({_rewrite_for_all_reviews(query, _PAIRS)})
    )"""


SERVE_STORED_RECOMMENDERS = f"""
WITH train AS MATERIALIZED ({_TRAIN}),
    {_lists("popularity", offline.REC_POPULARITY)},
    {_lists("item_knn", offline.backfill_with_popular_sql(offline.REC_ITEM_KNN))},
    {_lists("user_knn", offline.backfill_with_popular_sql(offline.REC_USER_KNN))},
    {_lists("content_tfidf", offline.backfill_with_popular_sql(offline.REC_CONTENT))},
    {_predicted_ratings_cte("item_rating", offline.PREDICT_ITEM_KNN)},
    {_predicted_ratings_cte("user_rating", offline.PREDICT_USER_KNN)},
    ranking AS ({_rewrite_for_all_reviews(offline.POPULARITY_RANKING, _USERS)})
SELECT lookup_id, coalesce(popularity, best) AS popularity, coalesce(item_knn, best) AS item_knn,
    coalesce(user_knn, best) AS user_knn, coalesce(content_tfidf, best) AS content_tfidf, item_rating, user_rating
FROM (
    SELECT lookups.*, if(user_reviews > 0, [], coalesce(top, [])) AS best
    FROM lookups LEFT JOIN ({_USERS}) USING (user_id),
        (SELECT list(parent_asin ORDER BY rank) AS top FROM ranking WHERE rank <= 10)
)
LEFT JOIN by_popularity USING (user_id) LEFT JOIN by_item_knn USING (user_id) LEFT JOIN by_user_knn USING (user_id)
LEFT JOIN by_content_tfidf USING (user_id)
LEFT JOIN by_item_rating USING (user_id, parent_asin) LEFT JOIN by_user_rating USING (user_id, parent_asin)
"""

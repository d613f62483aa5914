"""DuckDB reference queries for the deterministic recommendation jobs, using exhaustive candidate scoring."""

from starsift.plans.shop_sql import CLEAN_PRODUCTS, RATED_REVIEWS
from starsift.plans.similarity_sql import top_pairs_sql, cosine_similarity_sql
from starsift.plans.text_sql import SHORT_TEXT, tfidf_sql, tokenise_sql, vocabulary_sql

# ``age`` is 0 for a user's latest review, 1 for the one before, and so on.
_HISTORIES = f"""
SELECT line_no, user_id, parent_asin, rating, count(*) OVER (PARTITION BY user_id) - 1 AS user_reviews,
    row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, line_no DESC) - 1 AS age
FROM ({RATED_REVIEWS})
"""
TRAIN = f"SELECT * FROM ({_HISTORIES}) WHERE age > 0"
TEST = f"SELECT * FROM ({_HISTORIES}) WHERE age = 0 AND user_reviews > 0"
_RATINGS = f"SELECT user_id, parent_asin, sum(rating) AS rating_sum FROM ({TRAIN}) GROUP BY ALL"

HOLDOUT_SPLIT = f"""
SELECT line_no, user_id, parent_asin, rating, if(age = 0, 'test', 'train') AS split
FROM ({_HISTORIES}) WHERE user_reviews > 0
"""

ID_INDEX = f"""
SELECT entity, id, row_number() OVER (PARTITION BY entity ORDER BY min(place)) - 1 AS idx, count(*) AS n_reviews
FROM (
    SELECT unnest(['user', 'product']) AS entity, unnest([user_id, parent_asin]) AS id, place
    FROM (SELECT *, row_number() OVER (ORDER BY user_id, age DESC) AS place FROM ({TRAIN}))
) GROUP BY entity, id
"""

USER_HISTORIES = f"""
SELECT user_id, history, history[greatest(len(history) - 4, 1):] AS last_five,
    list_sort(list_distinct(history)) AS seen,
    list_sort(list_distinct(list_append(history, parent_asin))) AS seen_with_target
FROM (SELECT user_id, list(parent_asin ORDER BY age DESC) AS history FROM ({TRAIN}) GROUP BY user_id)
JOIN ({TEST}) USING (user_id)
"""

COLD_START_FLAGS = f"""
SELECT user_id, parent_asin, user_reviews, coalesce(n, 0) AS item_reviews,
    user_reviews < 3 AS cold_user, item_reviews < 3 AS cold_item
FROM ({TEST}) LEFT JOIN (SELECT parent_asin, count(*) AS n FROM ({TRAIN}) GROUP BY ALL) USING (parent_asin)
"""

POPULARITY_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, parent_asin) AS rank
FROM (
    SELECT parent_asin, count(*) AS n_reviews, avg(rating) AS avg_rating, avg_rating * ln(1 + n_reviews) AS score
    FROM ({TRAIN}) GROUP BY parent_asin
)
"""


def _rating_neighbours_sql(key: str, other: str, size: int) -> str:
    vectors = f"""
    SELECT {key}, {other} AS term,
        rating_sum / nullif(sqrt(sum(rating_sum ** 2) OVER (PARTITION BY {key})), 0) AS weight
    FROM ({_RATINGS})
    """
    return top_pairs_sql(cosine_similarity_sql(vectors, vectors, key), key, size)


def _top_unseen_sql(candidates: str) -> str:
    unseen_candidates = (
        f"SELECT * FROM ({candidates}) ANTI JOIN ({TRAIN}) USING (user_id, parent_asin)"
    )
    return top_pairs_sql(unseen_candidates, "user_id", 10, other="parent_asin")


def item_knn_lists(size: int) -> str:
    """Build the SQL for item-based kNN recommendations with the given neighbourhood size."""
    return _top_unseen_sql(f"""
    SELECT user_id, neighbour AS parent_asin, sum(score) AS score
    FROM ({_RATINGS}) JOIN ({_rating_neighbours_sql("parent_asin", "user_id", size)}) USING (parent_asin)
    GROUP BY user_id, neighbour
    """)


def user_knn_lists(size: int) -> str:
    """Build the SQL for user-based kNN recommendations with the given neighbourhood size."""
    return _top_unseen_sql(f"""
    SELECT n.user_id, parent_asin, sum(score * rating_sum) AS score
    FROM ({_rating_neighbours_sql("user_id", "parent_asin", size)}) n JOIN ({_RATINGS}) r ON r.user_id = neighbour
    GROUP BY ALL
    """)


ITEM_NEIGHBOURS = _rating_neighbours_sql("parent_asin", "user_id", 50)

USER_NEIGHBOURS = _rating_neighbours_sql("user_id", "parent_asin", 50)

_DOCUMENTS = tokenise_sql(CLEAN_PRODUCTS, SHORT_TEXT)
_CONTENT = tfidf_sql(
    _DOCUMENTS, "tokens || pairs", vocabulary_sql(_DOCUMENTS, "tokens || pairs", 50_000)
)

CONTENT_NEIGHBOURS = top_pairs_sql(
    cosine_similarity_sql(_CONTENT, _CONTENT), "parent_asin", 100
)

REC_POPULARITY = _top_unseen_sql(
    f"SELECT user_id, p.parent_asin, score FROM ({TEST}), ({POPULARITY_RANKING}) p"
)

REC_ITEM_KNN = item_knn_lists(50)

REC_USER_KNN = user_knn_lists(50)

REC_CONTENT = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, best_rank, parent_asin)::INT AS rank,
    parent_asin, votes, best_rank
FROM (
    SELECT user_id, neighbour AS parent_asin, count(*)::INT AS votes, min(rank) AS best_rank
    FROM ({TRAIN}) JOIN ({CONTENT_NEIGHBOURS}) USING (parent_asin) WHERE age <= 5 GROUP BY user_id, neighbour
) ANTI JOIN ({TRAIN}) USING (user_id, parent_asin)
QUALIFY rank <= 10
"""

REC_COLD_ITEMS = f"""
SELECT row_number() OVER (ORDER BY parent_asin)::INT AS rank, parent_asin, count(*) AS n_reviews
FROM ({TRAIN}) GROUP BY parent_asin HAVING count(*) < 3 QUALIFY rank <= 10
"""


def backfill_with_popular_sql(recommendations: str) -> str:
    """Build the SQL that backfills each user's recommendations with popular products, up to ten in total.

    Model recommendations rank first and apply only to warm users; cold-start users get only popular products.
    """
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY min(place))::INT AS rank, parent_asin,
        if(min(place) <= 10, 'model', 'popularity') AS source
    FROM (
        SELECT user_id, parent_asin, rank AS place FROM ({recommendations})
        WHERE user_id IN (SELECT user_id FROM ({TEST}) WHERE user_reviews >= 3)
        UNION ALL SELECT user_id, parent_asin, 10 + rank FROM ({REC_POPULARITY})
    ) GROUP BY user_id, parent_asin QUALIFY rank <= 10
    """


REC_ROUTED = f"""
WITH cold_target AS (SELECT user_id FROM ({COLD_START_FLAGS}) WHERE cold_item AND NOT cold_user)
SELECT user_id, method, rank, parent_asin, source FROM (
    SELECT 'popularity' AS method, user_id, rank, parent_asin, 'popularity' AS source FROM ({REC_POPULARITY})
    UNION ALL SELECT 'item_knn', * FROM ({backfill_with_popular_sql(REC_ITEM_KNN)})
    UNION ALL SELECT 'user_knn', * FROM ({backfill_with_popular_sql(REC_USER_KNN)})
    UNION ALL SELECT 'content_tfidf', * FROM ({backfill_with_popular_sql(REC_CONTENT)}) ANTI JOIN cold_target USING (user_id)
    UNION ALL SELECT 'content_tfidf', user_id, rank, parent_asin, 'cold_items' FROM cold_target, ({REC_COLD_ITEMS})
)
"""


def _predictions_sql(neighbour_ratings: str) -> str:
    return f"""
    SELECT user_id, parent_asin, rating AS actual, coalesce(sum(score * rating_sum) / sum(score), 3) AS predicted,
        count(score) AS n_support
    FROM ({TEST}) SEMI JOIN ({TRAIN}) USING (parent_asin) LEFT JOIN ({neighbour_ratings}) USING (user_id, parent_asin)
    GROUP BY ALL
    """


PREDICT_ITEM_KNN = _predictions_sql(f"""
SELECT user_id, neighbour AS parent_asin, score, rating_sum
FROM ({_RATINGS}) JOIN ({ITEM_NEIGHBOURS}) USING (parent_asin)
UNION ALL SELECT user_id, parent_asin, 1, rating_sum FROM ({_RATINGS})
""")

PREDICT_USER_KNN = _predictions_sql(f"""
SELECT n.user_id, parent_asin, score, rating_sum FROM ({USER_NEIGHBOURS}) n JOIN ({_RATINGS}) r ON r.user_id = neighbour
""")

"""DuckDB reference queries for the exact similarity jobs, using brute-force pairwise scoring."""

from starsift.plans.shop_sql import CLEAN_PRODUCTS, NEWER_PRODUCTS, VALID_EMBEDDINGS
from starsift.plans.tables_sql import USER_FEATURES
from starsift.plans.text_sql import (
    PRODUCT_TFIDF,
    SHORT_TEXT,
    tfidf_sql,
    tokenise_sql,
    vocabulary_sql,
)


def top_pairs_sql(pairs: str, key: str, limit: int, other: str = "neighbour") -> str:
    """Build a query that ranks pairs by score and keeps the top ``limit`` per ``key``."""
    return f"""
    SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY round(score, 9) DESC, {other})::INT AS rank,
        * EXCLUDE {key}
    FROM ({pairs}) QUALIFY rank <= {limit}
    """


def cosine_similarity_sql(left: str, right: str, key: str = "parent_asin") -> str:
    """Build a query for the positive cosine similarities between two sets of unit vectors ``(key, term, weight)``."""
    return f"""
    SELECT a.{key}, b.{key} AS neighbour, sum(a.weight * b.weight) AS score
    FROM ({left}) a JOIN ({right}) b ON a.term = b.term AND a.{key} != b.{key} GROUP BY ALL HAVING score > 0
    """


def standardize_sql(column: str) -> str:
    """Build an expression that scales a column to mean 0 and population standard deviation 1 over all rows."""
    return f"coalesce(({column} - avg({column}) OVER ()) / nullif(stddev_pop({column}) OVER (), 0), 0)"


_COSINE = """coalesce(list_dot_product(a.vector, b.vector)
    / nullif(sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0), 0)"""
_BEHAVIOUR = [
    "n_reviews::DOUBLE",
    "coalesce(avg_rating, 0)",
    "pct_verified",
    "avg_helpful",
]


def _similar_users_sql(feature_exprs: list[str]) -> str:
    pairs = f"""
    WITH users AS (SELECT user_id, [{", ".join(feature_exprs)}] AS vector FROM ({USER_FEATURES}))
    SELECT a.user_id, b.user_id AS neighbour, {_COSINE} AS score FROM users a JOIN users b ON a.user_id != b.user_id
    """
    return top_pairs_sql(pairs, "user_id", 10)


_KNOWN = tokenise_sql(CLEAN_PRODUCTS, SHORT_TEXT)
_NEW = tokenise_sql(
    f"SELECT * FROM ({NEWER_PRODUCTS}) ANTI JOIN ({CLEAN_PRODUCTS}) USING (parent_asin)",
    SHORT_TEXT,
)
_WORDS = vocabulary_sql(_KNOWN, "tokens", 5_000)

UNIGRAM_VECTORS = tfidf_sql(_KNOWN, "tokens", _WORDS)

SIMILAR_PRODUCTS_TFIDF = top_pairs_sql(
    cosine_similarity_sql(PRODUCT_TFIDF, PRODUCT_TFIDF), "parent_asin", 10
)

SIMILAR_PRODUCTS_UNIGRAM = top_pairs_sql(
    cosine_similarity_sql(UNIGRAM_VECTORS, UNIGRAM_VECTORS), "parent_asin", 10
)

SIMILAR_TO_NEW_PRODUCTS = top_pairs_sql(
    cosine_similarity_sql(tfidf_sql(_NEW, "tokens", _WORDS), UNIGRAM_VECTORS),
    "parent_asin",
    10,
)

SIMILAR_USERS_BEHAVIOUR = _similar_users_sql(
    [standardize_sql(column) for column in _BEHAVIOUR]
)

SIMILAR_USERS_BEHAVIOUR_RAW = _similar_users_sql(_BEHAVIOUR)

_OVERLAPS = """
WITH members AS (
    SELECT user_id, parent_asin, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, parent_asin FROM reviews WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL)
)
SELECT a.user_id, b.user_id AS neighbour, count(*) / (a.size + b.size - count(*)) AS score, count(*) AS n_shared
FROM members a JOIN members b ON a.parent_asin = b.parent_asin AND a.user_id != b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
"""

SIMILAR_USERS_JACCARD = top_pairs_sql(_OVERLAPS, "user_id", 10)

VECTOR_KNN_EXACT = f"""
WITH usable AS ({VALID_EMBEDDINGS}), pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour, unnest(['inner_product', 'cosine', 'euclidean']) AS metric,
        unnest([list_dot_product(a.vector, b.vector), {_COSINE}, list_distance(a.vector, b.vector)]) AS score
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id
)
SELECT metric, vec_id,
    row_number() OVER (
        PARTITION BY metric, vec_id ORDER BY round(score, 9) * if(metric = 'euclidean', 1, -1), neighbour
    )::INT AS rank,
    neighbour, score
FROM pairs QUALIFY rank <= 10
"""

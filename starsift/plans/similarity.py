"""Jobs that find similar products, users and vectors.

Each returns every id's ``k`` best neighbours with their rank. Where a job takes ``only``, it
answers just for those ids, while its model is still fitted on, and searches, all of them. Where it
takes ``recall``, a value below 1 finds only about that share of the true neighbours, but faster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import hash_bucket
from starsift.functions.ordering import DEFAULT_SEED
from starsift.operators.features import (
    PRODUCT_BUCKETS,
    USER_MEASURES,
    build_interaction_matrix,
)
from starsift.operators.linalg.scaling import standardize
from starsift.operators.linalg.svd import svd_of_entries, svd_of_vectors
from starsift.operators.linalg.vectors import build_dense_vectors, build_sparse_vectors
from starsift.operators.neighbours.cooccurrence import (
    JACCARD,
    find_cooccurrence_neighbours,
)
from starsift.operators.neighbours.dense import (
    EXACT,
    dense_neighbours,
    graph_neighbours,
    neighbours_at_widths,
    neighbours_by_every_metric,
)
from starsift.operators.neighbours.minhash import (
    Banding,
    minhash_neighbours,
    minhash_signatures,
)
from starsift.operators.neighbours.selection import Metric
from starsift.operators.neighbours.text import (
    find_approximate_text_neighbours,
    find_text_matches,
    text_neighbours,
)
from starsift.operators.ranking import seeded_sample
from starsift.operators.text_features import (
    COMPACT_TEXT,
    FULL_TEXT,
    SIGNED_HASH,
    WIDE_HASH,
    build_hashed_vectors,
)
from starsift.plans.shop import Shop
from starsift.plans.text import TEXT_EMBEDDING_WIDTH
from starsift.reporting import run_timed_queries
from starsift.workspace import run_concurrently, materialize

Ids = Sequence[str] | None

NEIGHBOURS = 10
EXAMPLE_IDS = 5
SWEPT_WIDTHS = (64, 128, 256)
HASHED_WIDTH = 128
MINHASHES = 128
# Users far outnumber products, and their latent vectors form clumps, which suits inverted lists.
USER_RECALL = 0.97


def similar_products_tfidf(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, only: Ids = None
) -> DataFrame:
    """Similar products by exact cosine of TF-IDF vectors over title, description and features."""
    vectors = Shop(spark, data_dir).tfidf(FULL_TEXT).vectors()
    return _rename_id_to_parent_asin(text_neighbours(vectors, k, only))


def similar_products_text_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    only: Ids = None,
    recall: float = 0.93,
) -> DataFrame:
    """Like :func:`similar_products_tfidf` for catalogues too large to compare all pairs, missing a few neighbours."""
    vectors = Shop(spark, data_dir).tfidf(FULL_TEXT).vectors()
    return _rename_id_to_parent_asin(
        find_approximate_text_neighbours(vectors, k, recall, only)
    )


def similar_products_unigram(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, only: Ids = None
) -> DataFrame:
    """Similar products by exact cosine over a compact single-word vocabulary of title and description."""
    vectors = Shop(spark, data_dir).tfidf(COMPACT_TEXT).vectors()
    return _rename_id_to_parent_asin(text_neighbours(vectors, k, only))


def similar_to_new_products(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Similar known products for the newly listed ones, by the text model fitted on the known catalogue."""
    shop = Shop(spark, data_dir)
    model = shop.tfidf(COMPACT_TEXT)
    new = shop.newer_products.join(
        model.documents.selectExpr("id AS parent_asin"), "parent_asin", "left_anti"
    )
    return _rename_id_to_parent_asin(
        find_text_matches(model.vectors(new), model.vectors(), k)
    )


def similar_products_svd(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    only: Ids = None,
    width: int = TEXT_EMBEDDING_WIDTH,
    recall: float = EXACT,
) -> DataFrame:
    """Similar products by cosine in a latent space of their TF-IDF vectors."""
    embedded = svd_of_vectors(Shop(spark, data_dir).tfidf(FULL_TEXT).vectors(), width)
    return _rename_id_to_parent_asin(
        dense_neighbours(embedded, k, Metric.COSINE, only, recall)
    )


def similar_products_hashed(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    only: Ids = None,
    width: int = HASHED_WIDTH,
    recall: float = EXACT,
) -> DataFrame:
    """Similar products without a vocabulary, by cosine in a latent space of hashed word counts."""
    embedded = svd_of_vectors(
        build_hashed_vectors(Shop(spark, data_dir).products, WIDE_HASH), width
    )
    return _rename_id_to_parent_asin(
        dense_neighbours(embedded, k, Metric.COSINE, only, recall)
    )


def similar_products_signed_hash(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    only: Ids = None,
    width: int = 64,
    recall: float = EXACT,
) -> DataFrame:
    """Similar products by cosine in a small latent space of compact, signed hashed word counts."""
    embedded = svd_of_vectors(
        build_hashed_vectors(Shop(spark, data_dir).products, SIGNED_HASH), width
    )
    return _rename_id_to_parent_asin(
        dense_neighbours(embedded, k, Metric.COSINE, only, recall)
    )


def svd_dimension_sweep(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    widths: Sequence[int] = SWEPT_WIDTHS,
) -> DataFrame:
    """Every product's nearest products at several latent widths, from one decomposition and one search."""
    embedded = svd_of_vectors(
        Shop(spark, data_dir).tfidf(COMPACT_TEXT).vectors(), max(widths)
    )
    return _rename_id_to_parent_asin(
        neighbours_at_widths(embedded, k, widths)
    ).withColumnRenamed("score", "distance")


def similar_users_behaviour(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, only: Ids = None
) -> DataFrame:
    """Similar users by cosine of their standardised behaviour features."""
    return _of_users(
        dense_neighbours(
            build_behaviour_vectors(Shop(spark, data_dir).user_features),
            k,
            Metric.COSINE,
            only,
        )
    )


def build_behaviour_vectors(user_features: DataFrame) -> DataFrame:
    """Each user's standardised features as a dense ``(id, vector)``."""
    return build_dense_vectors(
        standardize(user_features, USER_MEASURES), "user_id", USER_MEASURES
    )


def similar_users_behaviour_raw(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, only: Ids = None
) -> DataFrame:
    """Similar users by cosine of their unscaled behaviour features."""
    vectors = build_dense_vectors(
        Shop(spark, data_dir).user_features, "user_id", USER_MEASURES
    )
    return _of_users(dense_neighbours(vectors, k, Metric.COSINE, only))


def similar_users_latent_hashed(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    only: Ids = None,
    width: int = HASHED_WIDTH,
    recall: float = USER_RECALL,
) -> DataFrame:
    """Similar users by cosine in a latent space of their ratings, with products hashed into buckets."""
    embedded = build_hashed_user_embeddings(Shop(spark, data_dir).rated_reviews, width)
    return _of_users(dense_neighbours(embedded, k, Metric.COSINE, only, recall))


def build_hashed_user_embeddings(rated: DataFrame, width: int) -> DataFrame:
    """Each user's summed ratings per hash bucket of products, projected to a dense ``(id, vector)``."""
    buckets = rated.groupBy("user_id", hash_bucket("parent_asin", PRODUCT_BUCKETS))
    return svd_of_vectors(
        build_sparse_vectors(
            buckets.sum("rating").toDF("id", "feature", "value"), PRODUCT_BUCKETS
        ),
        width,
    )


def build_user_embeddings(rated: DataFrame, width: int) -> DataFrame:
    """Each user's mean rating per product, projected to a dense ``(id, vector)``."""
    entries = build_interaction_matrix(rated).selectExpr(
        "user_id AS id", "parent_asin AS feature", "rating_mean AS value"
    )
    return svd_of_entries(entries, width)


def similar_users_latent_mean(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    only: Ids = None,
    width: int = 64,
    recall: float = USER_RECALL,
) -> DataFrame:
    """The nearest users by Euclidean distance in a latent space of their mean ratings."""
    embedded = build_user_embeddings(Shop(spark, data_dir).rated_reviews, width)
    nearest = dense_neighbours(embedded, k, Metric.EUCLIDEAN, only, recall)
    return _of_users(nearest).withColumnRenamed("score", "distance")


def similar_users_jaccard(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, only: Ids = None
) -> DataFrame:
    """Similar users by exact Jaccard similarity of the sets of products they reviewed."""
    entries = materialize(Shop(spark, data_dir).product_sets).withColumn(
        "value", F.lit(1)
    )
    nearest = _of_users(find_cooccurrence_neighbours(entries, k, JACCARD, only))
    return nearest.selectExpr("* EXCEPT (dot)", "bigint(dot) AS n_shared")


def similar_users_minhash(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBOURS,
    only: Ids = None,
    n_hashes: int = MINHASHES,
) -> DataFrame:
    """Users with similar product sets, found through minhash buckets and ranked by exact Jaccard similarity."""
    return _of_users(
        minhash_neighbours(
            Shop(spark, data_dir).product_sets, k, Banding.for_threshold(n_hashes), only
        )
    )


def user_minhash_index(
    spark: SparkSession, data_dir: str, n_hashes: int = 64
) -> DataFrame:
    """Every user's minhash signature and band keys; users who share a key are likely to be similar."""
    sets = Shop(spark, data_dir).product_sets
    signatures = minhash_signatures(
        sets, ["id"], "feature", Banding.for_threshold(n_hashes)
    )
    return _of_users(signatures).withColumnRenamed("n_elements", "n_products")


def vector_knn_exact(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Every embedding's exact nearest neighbours by inner product, cosine and Euclidean distance."""
    return neighbours_by_every_metric(
        Shop(spark, data_dir).embeddings, k
    ).withColumnRenamed("id", "vec_id")


def vector_knn_approx(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, recall: float = 0.9
) -> DataFrame:
    """Every embedding's nearest neighbours by cosine, finding at least the share ``recall`` of the true ones."""
    nearest = graph_neighbours(
        Shop(spark, data_dir).embeddings, k, Metric.COSINE, recall
    )
    return nearest.withColumnRenamed("id", "vec_id")


def similarity_report(
    spark: SparkSession,
    data_dir: str,
    products: Ids = None,
    users: Ids = None,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """The neighbours of some products by three methods and of some users by three, side by side.

    By default these are the first five products of the catalogue and the five lowest user ids.
    """
    shop = Shop(spark, data_dir)
    if products is None:
        products = _ids(
            shop.products.orderBy("line_no").limit(EXAMPLE_IDS), "parent_asin"
        )
    if users is None:
        users = _ids(
            shop.user_features.orderBy("user_id").limit(EXAMPLE_IDS), "user_id"
        )
    vectors = materialize(shop.tfidf(FULL_TEXT).vectors())

    def latent_lists() -> DataFrame:
        return dense_neighbours(
            svd_of_vectors(vectors, TEXT_EMBEDDING_WIDTH), k, Metric.COSINE, products
        )

    user_jobs = (
        similar_users_behaviour,
        similar_users_latent_hashed,
        similar_users_minhash,
    )
    answers = {
        similar_products_tfidf: partial(text_neighbours, vectors, k, products),
        similar_products_svd: latent_lists,
        similar_products_hashed: partial(
            similar_products_hashed, spark, data_dir, k, products
        ),
        **{job: partial(job, spark, data_dir, k, users) for job in user_jobs},
    }
    return _benchmark_similarity_jobs(spark, answers)


def similarity_spot_check(
    spark: SparkSession,
    data_dir: str,
    n_ids: int = EXAMPLE_IDS,
    k: int = NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The exact neighbours of a seeded random sample of products and of users, for a look by eye."""
    shop = Shop(spark, data_dir)
    requests = {
        similar_products_unigram: _ids(
            seeded_sample(shop.products, "parent_asin", n_ids, seed), "parent_asin"
        ),
        similar_users_behaviour_raw: _ids(
            seeded_sample(shop.user_features, "user_id", n_ids, seed), "user_id"
        ),
    }
    return _benchmark_similarity_jobs(
        spark,
        {job: partial(job, spark, data_dir, k, ids) for job, ids in requests.items()},
    )


def _benchmark_similarity_jobs(
    spark: SparkSession,
    answers: dict[Callable[..., DataFrame], Callable[[], DataFrame]],
) -> DataFrame:
    """Compute and time the lists that stand for each similarity job, and stack them under the jobs' names."""

    def answer(job: Callable[..., DataFrame]) -> DataFrame:
        columns = ("query_id", "rank", "neighbour", "score")
        return run_timed_queries(
            "method", {job.__name__: lambda: answers[job]().toDF(*columns)}
        ).select("method", *columns)

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(answer, job) for job in answers)),
    )


def _ids(few_rows: DataFrame, key: str) -> list[str]:
    return [row[key] for row in few_rows.select(key).collect()]


def _rename_id_to_parent_asin(lists: DataFrame) -> DataFrame:
    return lists.withColumnRenamed("id", "parent_asin")


def _of_users(lists: DataFrame) -> DataFrame:
    return lists.withColumnRenamed("id", "user_id")

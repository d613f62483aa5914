"""Jobs that cluster products and users, and evaluate and profile the clusters."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.ordering import DEFAULT_SEED
from starsift.operators.clustering import centroids, profiles, silhouette
from starsift.operators.clustering.dbscan import dbscan
from starsift.operators.clustering.kmeans import KMeansFit, assign_clusters, fit_kmeans
from starsift.operators.clustering.points import Points
from starsift.operators.clustering.ward import ward_cuts
from starsift.operators.features import PRODUCT_MEASURES, USER_MEASURES
from starsift.operators.linalg.scaling import standardize
from starsift.operators.linalg.vectors import build_dense_vectors
from starsift.operators.text_features import COMPACT_TEXT, fit_tfidf
from starsift.plans.shop import EMBEDDING_DIM, Shop
from starsift.reporting import log_metrics, log_table, create_summary_df
from starsift.sources.tables import write_parquet
from starsift.workspace import materialize, resolve_output_dir

PRODUCT_CLUSTER_COUNTS = (3, 4, 5, 6, 8, 10)
TEXT_CLUSTER_COUNTS = (3, 4, 5, 6, 7, 8, 9, 10)
USER_CLUSTER_COUNTS = (3, 4, 5, 6, 8)
# Text clusters overlap, so a few products keep being reassigned long after the centroids have converged.
TEXT_SETTLED_SHARE = 0.01

DBSCAN_RADII = (0.6, 0.8, 1.0, 1.2)
DBSCAN_RADIUS = 1.2
DBSCAN_MIN_POINTS = 10
# At or above this noise fraction, the silhouette score of the remaining points is not meaningful.
MAX_NOISE_SHARE = 0.95

_EXAMPLE_COLUMNS = (
    "rank",
    "parent_asin",
    "title",
    "main_category",
    "n_reviews",
    "avg_rating",
)


def scaled_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the eight product features to mean 0 and population standard deviation 1."""
    features = Shop(spark, data_dir).product_features
    return standardize(
        features.select("parent_asin", *PRODUCT_MEASURES), PRODUCT_MEASURES
    )


def product_kmeans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cluster_counts: Sequence[int] = PRODUCT_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-means on product review statistics, select k by silhouette score and write ``products_kmeans``."""
    features = materialize(Shop(spark, data_dir).product_features.drop("line_no"))
    points = _build_scaled_points(features, "parent_asin", PRODUCT_MEASURES)
    fits = fit_kmeans(points, _feasible_cluster_counts(cluster_counts, points), seed)
    labelled = assign_clusters(points, fits)
    scores = silhouette.projected_silhouettes(labelled, points.width)
    assignments = _select_best_by_silhouette(
        points, labelled, [fit.k for fit in fits], scores, "parent_asin"
    )

    clustered = features.join(
        assignments.select("parent_asin", "cluster"), "parent_asin"
    )
    output = write_parquet(
        clustered, resolve_output_dir(spark, out_dir), "products_kmeans"
    )
    profile = profiles.cluster_profile(output, PRODUCT_MEASURES, "n_products")
    log_table("Product clusters", profile.orderBy("cluster"))
    examples = profiles.most_reviewed_products(output).select(
        "cluster", *_EXAMPLE_COLUMNS
    )
    log_table("Most reviewed products", examples.orderBy("cluster", "rank"))
    return assignments.drop("labels")


def product_kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    cluster_counts: Sequence[int] = PRODUCT_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return inertia, silhouette score and min/max cluster size per k for :func:`product_kmeans`."""
    points = _build_scaled_points(
        Shop(spark, data_dir).product_features, "parent_asin", PRODUCT_MEASURES
    )
    fits = fit_kmeans(points, cluster_counts, seed)
    labelled = assign_clusters(points, fits)
    sweep = _summarize_kmeans_sweep(
        labelled, fits, silhouette.projected_silhouettes(labelled, points.width)
    )
    return sweep.select("k", "inertia", "silhouette", "smallest", "largest")


def product_text_kmeans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cluster_counts: Sequence[int] = TEXT_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-means on product TF-IDF vectors, select k by silhouette score and write ``products_text_kmeans``."""
    shop = Shop(spark, data_dir)
    products = materialize(shop.products)
    model = fit_tfidf(products, shop.stop_words, COMPACT_TEXT)
    points = Points.collapse(materialize(model.vectors(keep_empty=True)))
    fits = fit_kmeans(
        points,
        _feasible_cluster_counts(cluster_counts, points),
        seed,
        TEXT_SETTLED_SHARE,
    )
    labelled = assign_clusters(points, fits)
    scores = _compute_text_silhouettes(points, labelled, fits)
    assignments = _select_best_by_silhouette(
        points, labelled, [fit.k for fit in fits], scores, "parent_asin"
    )
    assignments = assignments.drop("labels").withColumnRenamed(
        "cluster", "cluster_tfidf"
    )

    clustered = products.join(
        assignments.select("parent_asin", "cluster_tfidf"), "parent_asin"
    )
    output = write_parquet(
        clustered, resolve_output_dir(spark, out_dir), "products_text_kmeans"
    )
    output = output.withColumnRenamed("cluster_tfidf", "cluster")
    log_table(
        "Text clusters",
        profiles.cluster_profile(output, (), "n_products").orderBy("cluster"),
    )
    examples = profiles.first_listed_products(output).select(
        "cluster", "rank", "parent_asin", "title"
    )
    log_table("First products", examples.orderBy("cluster", "rank"))
    return assignments


def product_text_kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    cluster_counts: Sequence[int] = TEXT_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return inertia, silhouette score, min/max cluster size and centroids per k for :func:`product_text_kmeans`.

    Each centroid has one value per vocabulary term, in code point order.
    """
    model = Shop(spark, data_dir).tfidf(COMPACT_TEXT)
    points = Points.collapse(materialize(model.vectors(keep_empty=True)))
    fits = fit_kmeans(points, cluster_counts, seed, TEXT_SETTLED_SHARE)
    labelled = assign_clusters(points, fits)
    fits = [
        KMeansFit(fit.centres[:, model.features_by_term], fit.inertia) for fit in fits
    ]
    return _summarize_kmeans_sweep(
        labelled, fits, _compute_text_silhouettes(points, labelled, fits)
    )


def elbow_curve(
    spark: SparkSession, data_dir: str, max_clusters: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the k-means inertia and centroids of the scaled product features for each k."""
    points = _build_scaled_points(
        Shop(spark, data_dir).product_features, "parent_asin", PRODUCT_MEASURES
    )
    fits = fit_kmeans(points, range(1, max_clusters + 1), seed)
    curve = [
        (fit.k, points.n_members, fit.inertia, fit.centres.tolist()) for fit in fits
    ]
    return create_summary_df(
        spark,
        curve,
        "k int, n_products bigint, inertia double, centres array<array<double>>",
    )


def user_ward_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cluster_counts: Sequence[int] = USER_CLUSTER_COUNTS,
) -> DataFrame:
    """Cluster users by behaviour with Ward linkage, select the cut by silhouette score and write ``users_ward``."""
    features = materialize(Shop(spark, data_dir).user_features)
    points = _build_scaled_points(features, "user_id", USER_MEASURES)
    counts, labelled = ward_cuts(
        points, _feasible_cluster_counts(cluster_counts, points)
    )
    scores = silhouette.projected_silhouettes(labelled, points.width)
    assignments = _select_best_by_silhouette(
        points, labelled, counts, scores, "user_id"
    )

    clustered = features.join(assignments.select("user_id", "cluster"), "user_id")
    output = write_parquet(clustered, resolve_output_dir(spark, out_dir), "users_ward")
    log_table(
        "User clusters",
        profiles.cluster_profile(output, USER_MEASURES, "n_users").orderBy("cluster"),
    )
    return assignments.withColumnRenamed("labels", "cuts")


def user_ward_sweep(
    spark: SparkSession,
    data_dir: str,
    cluster_counts: Sequence[int] = USER_CLUSTER_COUNTS,
) -> DataFrame:
    """Return inertia, silhouette score and clusters sorted by size for each cut of :func:`user_ward_clusters`."""
    points = _build_scaled_points(
        Shop(spark, data_dir).user_features, "user_id", USER_MEASURES
    )
    counts, labelled = ward_cuts(points, cluster_counts)
    scores = silhouette.projected_silhouettes(labelled, points.width)
    cuts = profiles.cluster_moments(labelled, points.width).groupBy("clustering")
    clusters_by_size = "sort_array(collect_list((size, centre)), false) AS clusters"
    cut_stats = cuts.agg(
        F.expr("sum(size) AS n_users"),
        F.expr("sum(inertia) AS inertia"),
        F.expr(clusters_by_size),
    )
    return cut_stats.join(
        _build_silhouette_table(spark, counts, scores), "clustering"
    ).selectExpr(
        "k",
        "n_users",
        "inertia",
        "silhouette",
        "array_min(clusters.size) AS smallest",
        "array_max(clusters.size) AS largest",
        "chosen",
        "clusters.size AS sizes",
        "clusters.centre AS centres",
    )


def product_dbscan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    eps: float = DBSCAN_RADIUS,
    min_points: int = DBSCAN_MIN_POINTS,
) -> DataFrame:
    """Run DBSCAN on product review statistics, label noise as -1 and write ``products_dbscan``."""
    return _write_dbscan_clusters(
        _run_dbscan(Shop(spark, data_dir), eps, min_points), out_dir
    )


def product_dbscan_tuned(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radii: Sequence[float] = DBSCAN_RADII,
    min_points: int = DBSCAN_MIN_POINTS,
) -> DataFrame:
    """Run DBSCAN on products for several radii at once, select by silhouette score and write ``products_dbscan``.

    Ties go to the smallest radius. If no clustering can be scored, fall back to the largest radius.
    """
    features = materialize(Shop(spark, data_dir).product_features)
    points = _build_scaled_points(features, "line_no", PRODUCT_MEASURES)
    labelled, sweep = _run_dbscan_sweep(points, radii, min_points)
    for trial in sweep:
        log_metrics("Density clusters", **trial._asdict())
    scored_trials = (trial for trial in sweep if trial.silhouette is not None)
    best_eps = max(
        scored_trials, key=lambda trial: trial.silhouette, default=sweep[-1]
    ).eps
    log_metrics("Radius kept", eps=best_eps)

    clustered = _join_dbscan_labels(
        features, points, labelled.filter(F.col("eps") == best_eps)
    )
    silhouettes = F.array(*(F.lit(trial.silhouette).cast("double") for trial in sweep))
    return _write_dbscan_clusters(clustered, out_dir).withColumns(
        {"eps": F.lit(best_eps), "silhouettes": silhouettes}
    )


def product_dbscan_sweep(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[float] = DBSCAN_RADII,
    min_points: int = DBSCAN_MIN_POINTS,
) -> DataFrame:
    """Compare DBSCAN radii for products by cluster count, noise fraction and silhouette score."""
    points = _build_scaled_points(
        Shop(spark, data_dir).product_features, "line_no", PRODUCT_MEASURES
    )
    _, sweep = _run_dbscan_sweep(points, radii, min_points)
    schema = "eps double, n_clusters bigint, n_core bigint, n_noise bigint, noise_share double, silhouette double"
    return create_summary_df(spark, sweep, schema)


def cluster_profiles(
    spark: SparkSession, data_dir: str, eps: float = DBSCAN_RADIUS
) -> DataFrame:
    """Return the size and mean review statistics of each DBSCAN product cluster, including noise."""
    clustered = _run_dbscan(Shop(spark, data_dir), eps, DBSCAN_MIN_POINTS)
    return profiles.cluster_profile(clustered, PRODUCT_MEASURES, "n_products")


def cluster_examples(
    spark: SparkSession, data_dir: str, eps: float = DBSCAN_RADIUS
) -> DataFrame:
    """Return the most-reviewed and first-listed products of each DBSCAN cluster, including noise."""
    clustered = materialize(_run_dbscan(Shop(spark, data_dir), eps, DBSCAN_MIN_POINTS))
    most_reviewed = profiles.most_reviewed_products(clustered).withColumn(
        "pick", F.lit("most_reviewed")
    )
    first_listed = profiles.first_listed_products(clustered).withColumn(
        "pick", F.lit("first")
    )
    return most_reviewed.union(first_listed).select(
        "cluster", "pick", *_EXAMPLE_COLUMNS
    )


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to the label with the nearest centroid."""
    assignments = centroids.nearest_centroid(
        Shop(spark, data_dir).embeddings, EMBEDDING_DIM
    )
    return assignments.withColumnRenamed("id", "vec_id")


def silhouette_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Euclidean silhouette score of the embeddings, per label and overall."""
    return silhouette.silhouette_by_label(Shop(spark, data_dir).embeddings)


def _build_scaled_points(
    features: DataFrame, key: str, feature_cols: Sequence[str]
) -> Points:
    return Points.collapse(
        build_dense_vectors(standardize(features, feature_cols), key, feature_cols)
    )


def _compute_text_silhouettes(
    points: Points, labelled: DataFrame, fits: Sequence[KMeansFit]
) -> dict[int, float]:
    return silhouette.text_silhouettes(
        labelled, points.n_distinct, points.width, [fit.k for fit in fits]
    )


def _feasible_cluster_counts(
    cluster_counts: Sequence[int], points: Points
) -> list[int]:
    """Return the k values not exceeding the distinct point count, falling back to one cluster per distinct point."""
    return [k for k in cluster_counts if k <= points.n_distinct] or [
        max(points.n_distinct, 1)
    ]


def _round_and_select_best(scores: dict[int, float]) -> tuple[dict[int, float], int]:
    """Return the scores rounded for reporting and the index of the best clustering; ties go to the lowest index."""
    scores = {idx: round(score, 9) for idx, score in sorted(scores.items())}
    return scores, max(scores, key=scores.get, default=0)


def _build_silhouette_table(
    spark: SparkSession, counts: Sequence[int], scores: dict[int, float]
) -> DataFrame:
    scores, best_idx = _round_and_select_best(scores)
    rows = [(idx, k, scores.get(idx), idx == best_idx) for idx, k in enumerate(counts)]
    return create_summary_df(
        spark, rows, "clustering int, k int, silhouette double, chosen boolean"
    )


def _summarize_kmeans_sweep(
    labelled: DataFrame, fits: Sequence[KMeansFit], scores: dict[int, float]
) -> DataFrame:
    spark = labelled.sparkSession
    assignments = labelled.selectExpr(
        "weight", "posexplode(labels) AS (clustering, label)"
    )
    sizes = (
        assignments.groupBy("clustering", "label")
        .agg(F.expr("sum(weight) AS size"))
        .groupBy("clustering")
    )
    size_stats = sizes.agg(
        *map(
            F.expr,
            [
                "sum(size) AS n_products",
                "min(size) AS smallest",
                "max(size) AS largest",
            ],
        )
    )
    model_rows = [(fit.k, fit.inertia, fit.centres.tolist()) for fit in fits]
    return (
        size_stats.join(
            _build_silhouette_table(spark, [fit.k for fit in fits], scores),
            "clustering",
        )
        .join(
            create_summary_df(
                spark, model_rows, "k int, inertia double, centres array<array<double>>"
            ),
            "k",
        )
        .select(
            "k",
            "n_products",
            "inertia",
            "silhouette",
            "smallest",
            "largest",
            "chosen",
            "centres",
        )
    )


def _select_best_by_silhouette(
    points: Points,
    labelled: DataFrame,
    counts: Sequence[int],
    scores: dict[int, float],
    key: str,
) -> DataFrame:
    """Return ``(key, cluster, labels, k, silhouette)`` for the best k in ``counts``, which must be ascending."""
    scores, best_idx = _round_and_select_best(scores)
    log_metrics(
        "Silhouette", **{f"k{counts[idx]}": score for idx, score in scores.items()}
    )
    assignments = points.per_member(labelled, "labels").select(
        F.col("id").alias(key),
        F.get("labels", best_idx).alias("cluster"),
        "labels",
        F.lit(counts[best_idx] if counts else None).cast("int").alias("k"),
        F.lit(scores.get(best_idx)).cast("double").alias("silhouette"),
    )
    return materialize(assignments)


def _run_dbscan(shop: Shop, eps: float, min_points: int) -> DataFrame:
    """Run DBSCAN and return the product features with ``cluster`` and ``is_core`` columns."""
    features = materialize(shop.product_features)
    points = _build_scaled_points(features, "line_no", PRODUCT_MEASURES)
    return _join_dbscan_labels(features, points, dbscan(points, [eps], min_points))


def _join_dbscan_labels(
    features: DataFrame, points: Points, labelled: DataFrame
) -> DataFrame:
    labels = points.per_member(labelled, "cluster", "is_core")
    return features.join(labels.withColumnRenamed("id", "line_no"), "line_no")


def _write_dbscan_clusters(clustered: DataFrame, out_dir: str | None) -> DataFrame:
    output = write_parquet(
        clustered.drop("line_no"),
        resolve_output_dir(clustered.sparkSession, out_dir),
        "products_dbscan",
    )
    sizes = profiles.cluster_profile(output, (), "n_products")
    log_table(
        "Largest clusters", sizes.orderBy(F.desc("n_products"), "cluster").limit(10)
    )
    return output.select("parent_asin", "cluster", "is_core")


class _RadiusResult(NamedTuple):
    eps: float
    n_clusters: int = 0
    n_core: int = 0
    n_noise: int = 0
    noise_share: float | None = None
    silhouette: float | None = None


def _run_dbscan_sweep(
    points: Points, radii: Sequence[float], min_points: int
) -> tuple[DataFrame, list[_RadiusResult]]:
    """Return the materialized point labels for all radii, and the metrics per radius in ascending radius order."""
    radii = sorted({float(eps) for eps in radii})
    labelled = materialize(dbscan(points, radii, min_points))
    metrics_df = labelled.groupBy("eps").agg(
        F.expr("max(cluster) + 1 AS n_clusters"),
        F.expr("sum(if(is_core, weight, 0)) AS n_core"),
        F.expr("sum(if(cluster < 0, weight, 0)) AS n_noise"),
        F.expr("sum(if(cluster < 0, weight, 0)) / sum(weight) AS noise_share"),
    )
    metrics = {row.eps: row for row in metrics_df.collect()}
    scorable_radii = [
        eps
        for eps, row in sorted(metrics.items())
        if row.n_clusters >= 2 and row.noise_share < MAX_NOISE_SHARE
    ]
    silhouettes = (
        _compute_dbscan_silhouettes(labelled, scorable_radii) if scorable_radii else {}
    )
    trials = (_RadiusResult(*metrics.get(eps, [eps])) for eps in radii)
    return labelled, [
        trial._replace(silhouette=silhouettes.get(trial.eps)) for trial in trials
    ]


def _compute_dbscan_silhouettes(
    labelled: DataFrame, radii: Sequence[float]
) -> dict[float, float]:
    """Return the mean silhouette score per radius, excluding noise. ``radii`` must be ascending."""
    by_point = labelled.filter(F.col("eps").isin(*radii)).groupBy(
        "point", "vector", "weight"
    )
    points = by_point.agg(
        F.expr("sort_array(collect_list((eps, cluster))).cluster AS labels")
    )
    scores = silhouette.projected_silhouettes(
        materialize(points), len(PRODUCT_MEASURES)
    )
    return {radii[idx]: round(score, 9) for idx, score in scores.items()}

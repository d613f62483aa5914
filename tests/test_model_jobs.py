"""Check jobs with no SQL equivalent against exact NumPy results or by holdout accuracy."""

import logging
import re

import numpy as np
import pandas as pd
import pytest

from starsift.plans import (
    charts,
    clustering,
    clustering_sql,
    recommendation,
    recommendation_sql,
    similarity,
    similarity_sql,
    tables,
    tables_sql,
    text_sql,
)
from tests import brute_force
from tests.support import assert_same_rows, run_sql


def sql_to_pandas(data_dir, statement):
    return run_sql(data_dir, statement).to_pandas()


def pivot_to_matrix(df, key_col, feature_col, value_col):
    """Pivot long-format rows into a dense DataFrame indexed by ``key_col``."""
    return (
        df.drop_duplicates([key_col, feature_col])
        .pivot(index=key_col, columns=feature_col, values=value_col)
        .fillna(0)
    )


def load_numeric_features(data_dir, statement):
    df = sql_to_pandas(data_dir, statement)
    return (
        df.set_index(df.columns[0])
        .select_dtypes("number")
        .fillna(0)
        .astype(float)
        .sort_index()
    )


def assert_neighbours_close_to_exact(
    neighbours, vectors, n_components, max_error, max_loss
):
    """Assert that neighbour lists are complete, sorted and close to an exact SVD in scores and quality."""
    key_col, _, _, metric_col = neighbours.columns
    projected = brute_force.exact_svd_projection(vectors.to_numpy(), n_components)
    sign = -1 if metric_col == "distance" else 1
    exact = sign * (
        brute_force.distances(projected)
        if sign < 0
        else brute_force.cosines(projected, 1e-9)
    )
    np.fill_diagonal(exact, -np.inf)
    neighbours = neighbours.sort_values([key_col, "rank"])
    exact_pair_scores = exact[
        vectors.index.get_indexer(neighbours[key_col]),
        vectors.index.get_indexer(neighbours.neighbour),
    ]
    assert neighbours.groupby(key_col).neighbour.nunique().to_dict() == dict.fromkeys(
        vectors.index, 10
    )
    assert (
        np.diff(sign * neighbours[metric_col].to_numpy().reshape(-1, 10)) <= 1e-9
    ).all()
    assert np.abs(sign * neighbours[metric_col] - exact_pair_scores).mean() <= max_error
    assert np.sort(exact)[:, -10:].mean() - exact_pair_scores.mean() <= max_loss


@pytest.fixture(scope="module")
def tfidf(medium_shop):
    return pivot_to_matrix(
        sql_to_pandas(medium_shop, text_sql.PRODUCT_TFIDF),
        "parent_asin",
        "term",
        "weight",
    )


@pytest.fixture(scope="module")
def unigrams(medium_shop):
    return pivot_to_matrix(
        sql_to_pandas(medium_shop, similarity_sql.UNIGRAM_VECTORS),
        "parent_asin",
        "term",
        "weight",
    )


@pytest.fixture(scope="module")
def scaled_products(medium_shop):
    return load_numeric_features(medium_shop, clustering_sql.SCALED_PRODUCT_FEATURES)


def test_similar_products_svd(spark, medium_shop, tfidf):
    assert_neighbours_close_to_exact(
        similarity.similar_products_svd(spark, medium_shop).toPandas(),
        tfidf,
        256,
        0.05,
        0.02,
    )


def test_svd_dimension_sweep(spark, medium_shop, unigrams):
    sweep = similarity.svd_dimension_sweep(spark, medium_shop).toPandas()
    for dim in (64, 128, 256):
        assert_neighbours_close_to_exact(
            sweep[sweep.dim == dim].drop(columns="dim"), unigrams, dim, 0.03, 0.02
        )


def test_hashed_interactions_and_similar_users_latent_hashed(spark, medium_shop):
    interactions = tables.hashed_interactions(spark, medium_shop)
    pairs = run_sql(medium_shop, tables_sql.INTERACTION_MATRIX).select(
        ["user_id", "parent_asin", "rating_sum"]
    )
    assert_same_rows(interactions.select(pairs.column_names), pairs)
    interactions = interactions.toPandas()
    assert (
        interactions.groupby("parent_asin").bucket.nunique() == 1
    ).all() and interactions.bucket.between(0, 4095).all()
    np.testing.assert_allclose(
        interactions.bucket_sum,
        interactions.groupby(["user_id", "bucket"]).rating_sum.transform("sum"),
    )
    neighbours = similarity.similar_users_latent_hashed(spark, medium_shop).toPandas()
    assert_neighbours_close_to_exact(
        neighbours,
        pivot_to_matrix(interactions, "user_id", "bucket", "bucket_sum"),
        128,
        0.05,
        0.02,
    )


def test_similar_users_latent_mean(spark, medium_shop):
    vectors = pivot_to_matrix(
        sql_to_pandas(medium_shop, tables_sql.INTERACTION_MATRIX),
        "user_id",
        "parent_asin",
        "rating_mean",
    )
    tolerance = 0.01 * np.linalg.norm(vectors, axis=1).mean()
    assert_neighbours_close_to_exact(
        similarity.similar_users_latent_mean(spark, medium_shop).toPandas(),
        vectors,
        64,
        tolerance,
        tolerance,
    )


@pytest.mark.parametrize(
    "job",
    [similarity.similar_users_latent_hashed, similarity.similar_users_latent_mean],
)
def test_ivf_user_search_has_high_recall(spark, medium_shop, job):
    actual, exact = (
        job(spark, medium_shop, **settings).toPandas()
        for settings in ({}, {"recall": 1})
    )
    assert len(actual) == len(exact) and len(
        actual.merge(exact, on=["user_id", "neighbour"])
    ) >= 0.95 * len(exact)


def test_minhash_signatures_estimate_jaccard_similarity(spark, medium_shop):
    pairs = sql_to_pandas(
        medium_shop, "SELECT user_id, parent_asin, 1 AS one FROM reviews"
    ).dropna()
    interactions = pivot_to_matrix(pairs, "user_id", "parent_asin", "one")
    index = (
        similarity.user_minhash_index(spark, medium_shop)
        .toPandas()
        .set_index("user_id")
        .loc[interactions.index]
    )
    signatures = np.stack(index.signature)
    keys = np.stack(index.band_keys)
    exact = brute_force.jaccards(interactions.to_numpy())
    estimated = sum(np.equal.outer(values, values) for values in signatures.T) / 64
    assert (index.n_products == interactions.sum(axis=1)).all() and keys.shape[1] == 28
    assert (
        np.abs(estimated - exact)[exact > 0].mean() < 0.1
        and not estimated[exact == 0].any()
    )
    for band, band_keys in enumerate(keys.T):
        values = list(map(tuple, signatures[:, 2 * band : 2 * band + 2]))
        assert (
            len(set(band_keys)) == len(set(values)) == len(set(zip(band_keys, values)))
        )


def test_similar_users_minhash(spark, medium_shop):
    actual = similarity.similar_users_minhash(spark, medium_shop).toPandas()
    exact = sql_to_pandas(medium_shop, similarity_sql.SIMILAR_USERS_JACCARD)
    for threshold, min_recall in [(1, 1), (0.5, 0.95), (0.2, 0.7)]:
        assert (
            min_recall * (exact.score >= threshold).sum()
            <= (actual.score >= threshold).sum()
            <= (exact.score >= threshold).sum()
        )


def test_similar_products_text_approx(spark, medium_shop):
    exact = sql_to_pandas(medium_shop, similarity_sql.SIMILAR_PRODUCTS_TFIDF)
    actual = similarity.similar_products_text_approx(spark, medium_shop).toPandas()
    min_exact_scores = actual.parent_asin.map(exact.groupby("parent_asin").score.min())
    assert (actual.score >= min_exact_scores - 1e-9).sum() >= 0.9 * len(exact)
    assert (
        0.98 * (exact.score >= 0.5).sum()
        <= (actual.score >= 0.5).sum()
        <= (exact.score >= 0.5).sum()
    )


def test_vector_knn_approx(spark, medium_shop):
    exact = sql_to_pandas(medium_shop, similarity_sql.VECTOR_KNN_EXACT).query(
        "metric == 'cosine' and rank == 10"
    )
    actual = (
        similarity.vector_knn_approx(spark, medium_shop)
        .toPandas()
        .merge(exact, on="vec_id", suffixes=("", "_tenth"))
    )
    assert (
        len(actual) == 10 * len(exact)
        and (actual.score >= actual.score_tenth - 1e-9).mean() >= 0.9
    )


@pytest.mark.parametrize(
    ("job", "n_methods", "exact_methods"),
    [
        (
            similarity.similarity_report,
            6,
            ["similar_products_tfidf", "similar_users_behaviour"],
        ),
        (
            similarity.similarity_spot_check,
            2,
            ["similar_products_unigram", "similar_users_behaviour_raw"],
        ),
    ],
)
def test_similarity_reports_match_full_neighbour_lists(
    spark, odd_shop, job, n_methods, exact_methods
):
    report = job(spark, odd_shop).toPandas()
    assert (
        report.method.nunique() == n_methods
        and report.groupby("method").query_id.nunique().between(3, 5).all()
    )
    for method in exact_methods:
        actual = report[report.method == method]
        full_result = sql_to_pandas(
            odd_shop, getattr(similarity_sql, method.upper())
        ).set_axis(report.columns[1:], axis=1)
        columns = ["query_id", "rank", "neighbour"]
        assert sorted(actual[columns].values.tolist()) == sorted(
            full_result[full_result.query_id.isin(actual.query_id)][
                columns
            ].values.tolist()
        )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (charts.product_pca, tables_sql.PRODUCT_FEATURES),
        (charts.user_pca, tables_sql.USER_FEATURES),
    ],
    ids=["products", "users"],
)
def test_principal_components(spark, medium_shop, job, statement):
    features = load_numeric_features(medium_shop, statement)
    centred = (features - features.mean()).to_numpy()
    components = np.linalg.svd(centred, full_matrices=False)[2][:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    actual = (
        job(spark, medium_shop).toPandas().set_index(features.index.name).sort_index()
    )
    np.testing.assert_allclose(actual, centred @ components.T, atol=1e-8)


def validate_and_get_labels(df, points, label_col, tolerance):
    """Validate label numbering and silhouette; return ``(df, labels, k, silhouette)``, with rows in ``points`` order."""
    df = df.toPandas().set_index(points.index.name).loc[points.index]
    labels, ((k, silhouette),) = df[label_col].to_numpy(), set(zip(df.k, df.silhouette))
    assert set(labels) == set(range(k))
    assert silhouette == pytest.approx(
        brute_force.silhouette(brute_force.distances(points.to_numpy()), labels),
        abs=tolerance,
    )
    return df, labels, k, silhouette


@pytest.fixture
def reports(caplog):
    """Return a function that collects the reports logged so far, keyed by title."""
    caplog.set_level(logging.INFO, "starsift")
    return lambda: dict(
        record.message.split(":", 1)
        for record in caplog.records
        if record.name == "starsift"
    )


def assert_cluster_metrics_logged(reports, k_values, title, labels):
    """Assert that the silhouette score for each k and the size of each cluster were logged."""
    assert tuple(map(int, re.findall(r"k(\d+)=", reports["Silhouette"]))) == k_values
    assert [
        int(line.split(" | ")[1]) for line in reports[title].splitlines()[2:]
    ] == np.bincount(labels).tolist()


def test_product_kmeans(spark, medium_shop, scaled_products, tmp_path, reports):
    clustered = clustering.product_kmeans(spark, medium_shop, str(tmp_path))
    _, labels, k, silhouette = validate_and_get_labels(
        clustered, scaled_products, "cluster", 0.02
    )
    points = scaled_products.to_numpy()
    reference_labels = {
        n: brute_force.kmeans(points, n) for n in clustering.PRODUCT_CLUSTER_COUNTS
    }
    distances = brute_force.distances(points)
    assert (
        brute_force.nearest_centre_labels(
            points, brute_force.cluster_means(points, labels)
        )
        == labels
    ).mean() >= 0.99
    assert brute_force.within_cluster_sum_of_squares(
        points, labels
    ) <= 1.15 * brute_force.within_cluster_sum_of_squares(points, reference_labels[k])
    assert (
        max(
            brute_force.silhouette(distances, reference)
            for reference in reference_labels.values()
        )
        <= silhouette + 0.1
    )
    assert len(
        pd.read_parquet(tmp_path / "products_kmeans", columns=["star_5", "cluster"])
    ) == len(points)
    assert_cluster_metrics_logged(
        reports(), clustering.PRODUCT_CLUSTER_COUNTS, "Product clusters", labels
    )
    examples = re.findall(r"\n  \d+ \| [123] \|", reports()["Most reviewed products"])
    assert len(examples) == np.bincount(labels).clip(0, 3).sum()

    sweep = clustering.product_kmeans_sweep(spark, medium_shop).collect()
    best = max(sweep, key=lambda row: row.silhouette)
    sizes = np.bincount(labels)
    assert sorted(row.k for row in sweep) == list(reference_labels)
    assert best == pytest.approx(
        (
            k,
            brute_force.within_cluster_sum_of_squares(points, labels),
            silhouette,
            min(sizes),
            max(sizes),
        )
    )


def test_product_text_kmeans(spark, medium_shop, unigrams, scaled_products, reports):
    vectors = unigrams.reindex(scaled_products.index, fill_value=0)
    points = brute_force.exact_svd_projection(vectors.to_numpy(), len(vectors))
    clustered = clustering.product_text_kmeans(spark, medium_shop)
    _, labels, k, silhouette = validate_and_get_labels(
        clustered, pd.DataFrame(points, vectors.index), "cluster_tfidf", 0.005
    )
    reference_labels = {
        n: brute_force.kmeans(points, n) for n in clustering.TEXT_CLUSTER_COUNTS
    }
    distances = brute_force.distances(points)
    total_inertia = ((points - points.mean(axis=0)) ** 2).sum()
    assert (
        brute_force.nearest_centre_labels(
            points, brute_force.cluster_means(points, labels)
        )
        == labels
    ).mean() >= 0.95
    assert total_inertia - brute_force.within_cluster_sum_of_squares(
        points, labels
    ) >= 0.85 * (
        total_inertia
        - brute_force.within_cluster_sum_of_squares(points, reference_labels[k])
    )
    assert (
        max(
            brute_force.silhouette(distances, reference)
            for reference in reference_labels.values()
        )
        <= silhouette + 0.02
    )
    assert_cluster_metrics_logged(
        reports(), clustering.TEXT_CLUSTER_COUNTS, "Text clusters", labels
    )

    sweep = sorted(clustering.product_text_kmeans_sweep(spark, medium_shop).collect())
    assert [(row.k, row.chosen) for row in sweep] == [
        (n, n == k) for n in reference_labels
    ]
    for row in sweep:
        centre_distances = brute_force.distances(
            vectors.sort_index(axis=1).to_numpy(), np.array(row.centres)
        )
        sizes = np.bincount(centre_distances.argmin(axis=1))
        assert (row.n_products, row.smallest, row.largest) == (
            len(points),
            sizes.min(),
            sizes.max(),
        )
        assert row.inertia == pytest.approx((centre_distances.min(axis=1) ** 2).sum())
        assert row.silhouette == pytest.approx(
            brute_force.silhouette(distances, centre_distances.argmin(axis=1)),
            abs=0.005,
        )
        assert total_inertia - row.inertia >= 0.85 * (
            total_inertia
            - brute_force.within_cluster_sum_of_squares(points, reference_labels[row.k])
        )


def test_elbow_curve(spark, medium_shop, scaled_products):
    points = scaled_products.to_numpy()
    curve = sorted(clustering.elbow_curve(spark, medium_shop).collect())
    assert [row.k for row in curve] == list(range(1, 11)) and curve[
        0
    ].inertia == pytest.approx(points.size)
    for row in curve:
        assert row.n_products == len(points)
        assert row.inertia == pytest.approx(
            (
                brute_force.distances(points, np.array(row.centres)).min(axis=1) ** 2
            ).sum()
        )
        assert row.inertia <= 1.15 * brute_force.within_cluster_sum_of_squares(
            points, brute_force.kmeans(points, row.k)
        )


def test_user_ward_clusters(spark, medium_shop, reports):
    features = load_numeric_features(medium_shop, tables_sql.USER_FEATURES)
    scaled = (features - features.mean()) / features.std(ddof=0)
    k_values = clustering.USER_CLUSTER_COUNTS
    clustered, labels, k, silhouette = validate_and_get_labels(
        clustering.user_ward_clusters(spark, medium_shop), scaled, "cluster", 0.02
    )
    points = scaled.to_numpy()
    cuts = dict(zip(k_values, np.stack(clustered.cuts).T, strict=True))
    exact = brute_force.ward(points, k_values)
    distances = brute_force.distances(points)
    assert (labels == cuts[k]).all()
    for n_clusters, cut in cuts.items():
        assert brute_force.within_cluster_sum_of_squares(
            points, cut
        ) <= 1.1 * brute_force.within_cluster_sum_of_squares(points, exact[n_clusters])
        assert brute_force.silhouette(distances, cut) <= silhouette + 0.02
    assert [
        len(set(zip(*list(cuts.values())[: depth + 1])))
        for depth in range(len(k_values))
    ] == list(k_values)
    assert_cluster_metrics_logged(reports(), k_values, "User clusters", labels)

    sweep = sorted(clustering.user_ward_sweep(spark, medium_shop).collect())
    assert [(row.k, row.chosen) for row in sweep] == [
        (n_clusters, n_clusters == k) for n_clusters in k_values
    ]
    for row, cut in zip(sweep, cuts.values()):
        clusters = sorted(
            zip(np.bincount(cut), brute_force.cluster_means(points, cut).tolist()),
            reverse=True,
        )
        assert row.sizes == [size for size, _ in clusters]
        assert (row.n_users, row.largest, row.smallest) == (
            len(points),
            row.sizes[0],
            row.sizes[-1],
        )
        np.testing.assert_allclose(
            row.centres, [centre for _, centre in clusters], atol=1e-9
        )
        assert row.inertia == pytest.approx(
            brute_force.within_cluster_sum_of_squares(points, cut)
        )
        assert row.silhouette == pytest.approx(
            brute_force.silhouette(distances, cut), abs=0.01
        )


def test_product_dbscan_sweep(spark, medium_shop, scaled_products):
    points = scaled_products.to_numpy()
    sweep = clustering.product_dbscan_sweep(
        spark, medium_shop, radii=[0.25, *clustering.DBSCAN_RADII]
    ).collect()
    assert len(sweep) == 5 and any(row.silhouette is not None for row in sweep)
    for row in sweep:
        labels, is_core = brute_force.dbscan(points, row.eps, 10)
        is_clustered = labels >= 0
        assert row[1:5] == (
            labels.max() + 1,
            is_core.sum(),
            (~is_clustered).sum(),
            pytest.approx((~is_clustered).mean()),
        )
        if row.n_clusters >= 2 and row.noise_share < 0.95:
            assert row.silhouette == pytest.approx(
                brute_force.silhouette(
                    brute_force.distances(points[is_clustered]), labels[is_clustered]
                ),
                abs=0.02,
            )
        else:
            assert row.silhouette is None


@pytest.mark.parametrize(
    "radii",
    [(0.25, *clustering.DBSCAN_RADII), (40.0, 50.0)],
    ids=["best", "none can be judged"],
)
def test_product_dbscan_tuned(spark, medium_shop, scaled_products, tmp_path, radii):
    product_order_sql = (
        "SELECT parent_asin FROM products GROUP BY ALL ORDER BY min(line_no)"
    )
    points = scaled_products.reindex(
        sql_to_pandas(medium_shop, product_order_sql).parent_asin
    ).dropna()
    actual = clustering.product_dbscan_tuned(
        spark, medium_shop, str(tmp_path), radii
    ).toPandas()
    eps = actual.eps[0]
    scores = pd.Series(actual.silhouettes[0], radii, float).dropna()
    assert len(actual) == len(points) and eps == (
        scores.idxmax() if len(scores) else radii[-1]
    )
    labels, is_core = brute_force.dbscan(points.to_numpy(), eps, 10)
    stored = pd.read_parquet(tmp_path / "products_dbscan")
    for df in (
        table.set_index("parent_asin").loc[points.index] for table in (actual, stored)
    ):
        assert (df.cluster == labels).all() and (df.is_core == is_core).all()
    if len(scores):
        exact = brute_force.silhouette(
            brute_force.distances(points.to_numpy()[labels >= 0]), labels[labels >= 0]
        )
        assert scores[eps] == pytest.approx(exact, abs=0.02)


def test_random_split_holds_out_one_review_per_user_uniformly(spark, medium_shop):
    split = recommendation.holdout_split_random(spark, medium_shop)
    assert_same_rows(
        split.drop("split"),
        run_sql(medium_shop, recommendation_sql.HOLDOUT_SPLIT).drop_columns("split"),
    )
    by_user = split.toPandas().sort_values("line_no").groupby("user_id").split
    expected = (1 / by_user.size()).sum()
    assert by_user.agg(lambda splits: (splits == "test").sum() == 1).all()
    for boundary_splits in (by_user.first(), by_user.last()):
        assert abs((boundary_splits == "test").sum() - expected) <= 4 * np.sqrt(
            expected
        )


def test_sample_test_reviews(spark, medium_shop):
    population = sql_to_pandas(medium_shop, recommendation_sql.TEST)
    sample = recommendation.sample_test_reviews(spark, medium_shop, size=200).toPandas()
    assert (
        sorted(sample.position) == list(range(1, 201))
        and sample.merge(population).line_no.nunique() == 200
    )
    assert abs((sample.line_no < population.line_no.median()).sum() - 100) < 28


def test_latent_factors_beat_random_baseline_on_holdout(spark, medium_shop):
    train, test = (
        sql_to_pandas(medium_shop, statement)[["user_id", "parent_asin"]]
        for statement in (recommendation_sql.TRAIN, recommendation_sql.TEST)
    )
    expected_random_hits = len(test) * 10 / train.parent_asin.nunique()
    latent_recs, random_recs = (
        job(spark, medium_shop).toPandas()
        for job in (recommendation.rec_latent_factors, recommendation.rec_random)
    )
    for recs in (latent_recs, random_recs):
        assert recs.merge(train).empty and recs.groupby(
            "user_id"
        ).parent_asin.nunique().to_dict() == dict.fromkeys(test.user_id, 10)
    assert len(latent_recs.merge(test)) > 4 * expected_random_hits
    assert (
        abs(len(random_recs.merge(test)) - expected_random_hits)
        < 4 * np.sqrt(expected_random_hits) + 2
    )


def test_rec_most_active_users_matches_each_recommender(spark, odd_shop):
    actual = recommendation.rec_most_active_users(spark, odd_shop).toPandas()
    train = sql_to_pandas(odd_shop, recommendation_sql.TRAIN)
    assert len(actual) == 50 and set(zip(actual.user_id, actual.n_reviews)) == set(
        train.groupby("user_id").size().nlargest(5).items()
    )
    assert actual.merge(
        train, left_on=["user_id", "random_pick"], right_on=["user_id", "parent_asin"]
    ).empty
    for method, statement in {
        "popularity": recommendation_sql.REC_POPULARITY,
        "item_knn": recommendation_sql.REC_ITEM_KNN,
        "user_knn": recommendation_sql.REC_USER_KNN,
        "content_tfidf": recommendation_sql.REC_CONTENT,
    }.items():
        joined = actual.merge(
            sql_to_pandas(odd_shop, statement), on=["user_id", "rank"], how="left"
        )
        assert joined[method].fillna("none").equals(joined.parent_asin.fillna("none"))

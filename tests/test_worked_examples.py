"""Tests that check jobs against hand-calculated results on small synthetic shop datasets."""

from datetime import UTC, datetime
from math import sqrt

import pytest

from starsift.plans import catalogue, charts, recommendation, tables
from tests.support import to_sorted_tuples, write_shop

# Each tuple is (user, product, rating, day in January 2020). Line numbers start at 1.
REVIEWS = [
    ("ann", "cable", 3, 1),
    ("ann", "lamp", 4, 2),
    ("ann", "radio", 5, 3),
    ("bob", "lamp", 2, None),
    ("bob", "cable", 4, 5),
    ("bob", "radio", 3, 6),
    ("cay", "lamp", 3, 7),
    ("cay", "radio", 4, 8),
    ("cay", "tripod", 1, 8),
    ("dee", "cable", 5, 9),
    (None, "cable", None, 10),
]
LISTINGS = [
    ("cable", "Headphone cable"),
    ("lamp", None),
    ("lamp", "Headphone lamp"),
    ("stand", "Headphone stand"),
]


def day(day_of_month):
    return day_of_month and datetime(2020, 1, day_of_month, tzinfo=UTC)


def make_review_rows(reviews):
    return [
        {
            "line_no": line_no,
            "user_id": user_id,
            "parent_asin": asin,
            "rating": rating,
            "ts": day(day_of_month),
        }
        for line_no, (user_id, asin, rating, day_of_month) in enumerate(reviews, 1)
    ]


@pytest.fixture(scope="module")
def shop(data_root, tmp_path_factory):
    reviews = [
        row | {"helpful_vote": row["line_no"]} for row in make_review_rows(REVIEWS)
    ]
    products = [
        {"line_no": line_no, "parent_asin": asin, "title": title}
        for line_no, (asin, title) in enumerate(LISTINGS)
    ]
    return write_shop(
        data_root,
        tmp_path_factory.mktemp("worked"),
        {"reviews": reviews, "products": products},
    )


def test_holds_out_latest_review_with_null_timestamps_last_and_line_no_tiebreak(
    spark, shop
):
    split = dict(
        to_sorted_tuples(
            recommendation.holdout_split(spark, shop).select("line_no", "split")
        )
    )
    assert split == dict.fromkeys([1, 2, 5, 6, 7, 8], "train") | dict.fromkeys(
        [3, 4, 9], "test"
    )


def test_product_features(spark, shop):
    assert to_sorted_tuples(tables.product_features(spark, shop)) == [
        ("cable", "", "Headphone cable", 3, 4.0, (1 + 5 + 10 + 11) / 4, 0, 0, 1, 1, 1),
        ("lamp", "", "", 3, 3.0, (2 + 4 + 7) / 3, 0, 1, 1, 1, 0),
    ]


def test_catalogue_queries_for_first_product_and_user(spark, shop):
    assert to_sorted_tuples(catalogue.catalogue_query_suite(spark, shop, limit=2)) == [
        ("breakdown", 1, "cable", None, None, None, 1),
        ("breakdown", 2, "cable", None, 3.0, None, 1),
        ("breakdown", 3, "cable", None, 4.0, None, 1),
        ("breakdown", 4, "cable", None, 5.0, None, 1),
        ("history", 1, "radio", None, 5.0, day(3), None),
        ("history", 2, "lamp", None, 4.0, day(2), None),
        ("history", 3, "cable", None, 3.0, day(1), None),
        ("info", 1, "cable", "Headphone cable", None, None, None),
        ("recent", 1, "cable", "", None, day(10), None),
        ("recent", 2, "cable", "", 5.0, day(9), None),
        ("search", 1, "cable", "Headphone cable", None, None, None),
        ("stats", 1, "cable", None, 4.0, None, 4),
    ]


def test_activity_histograms(spark, shop):
    """Review counts are 1, 3, 3 and 3 for users (bin width 0.04) and 1, 3, 3 and 4 for products (bin width 0.06)."""
    nonempty_bins_df = (
        charts.activity_histograms(spark, shop)
        .filter("n_ids > 0")
        .select("bin", "n_ids", "bin_start")
    )
    expected = [(1, 1, 1.0), (1, 1, 1.0), (34, 2, 2.98), (50, 1, 3.94), (50, 3, 2.96)]
    assert to_sorted_tuples(nonempty_bins_df) == list(map(pytest.approx, expected))


def test_item_and_user_knn_predictions(spark, shop):
    """Training ratings are ann (cable 3, lamp 4), bob (cable 4, radio 3) and cay (lamp 3, radio 4).

    Each vector has norm 5 and each pair shares one feature, so all cosines are 12 / 25. Tripod is unseen in training.
    """
    expected_item_knn = [
        ("ann", "radio", 5, (3 + 4) / 2, 2),
        ("bob", "lamp", 2, (4 + 3) / 2, 2),
    ]
    assert to_sorted_tuples(recommendation.predict_item_knn(spark, shop)) == list(
        map(pytest.approx, expected_item_knn)
    )
    # With one neighbour, ties are broken by lowest ID: ann's neighbour is bob, and bob's is ann.
    expected_user_knn = [("ann", "radio", 5, 3, 1), ("bob", "lamp", 2, 4, 1)]
    assert to_sorted_tuples(
        recommendation.predict_user_knn(spark, shop, neighbours=1)
    ) == list(map(pytest.approx, expected_user_knn))


def test_predictions_weight_ratings_by_similarity(spark, data_root, tmp_path):
    train = [
        ("ann", "a", 1),
        ("ann", "b", 2),
        ("bob", "a", 2),
        ("bob", "t", 1),
        ("cay", "b", 2),
        ("cay", "t", 4),
    ]
    holdout = [("ann", "t", 3), ("bob", "x", 1), ("cay", "x", 1)]
    data_dir = write_shop(
        data_root,
        tmp_path,
        {"reviews": make_review_rows([(*row, 1) for row in train + holdout])},
    )
    sim_a_t = 2 / sqrt(5 * 17)
    sim_b_t = 8 / sqrt(8 * 17)
    sim_ann_bob = 2 / sqrt(5 * 5)
    sim_ann_cay = 4 / sqrt(5 * 20)
    (item_knn_row,), (user_knn_row,) = (
        job(spark, data_dir).collect()
        for job in (recommendation.predict_item_knn, recommendation.predict_user_knn)
    )
    assert item_knn_row.predicted == pytest.approx(
        (1 * sim_a_t + 2 * sim_b_t) / (sim_a_t + sim_b_t)
    )
    assert user_knn_row.predicted == pytest.approx(
        (1 * sim_ann_bob + 4 * sim_ann_cay) / (sim_ann_bob + sim_ann_cay)
    )


@pytest.mark.parametrize(
    "job", [recommendation.user_neighbours, recommendation.item_neighbours]
)
def test_breaks_score_ties_by_id_when_many_vectors_share_a_feature(
    spark, data_root, tmp_path, job
):
    """All 520 vectors have three equal entries and share one feature, so every cosine similarity is 1 / 3."""
    ids = [f"v{i:04d}" for i in range(520)]
    ratings = [1.1, 2.3, 3.3, 3.7, 4.1, 4.7, 4.9]
    entries = [
        (key, feature, ratings[n % 7])
        for n, key in enumerate(ids)
        for feature in ("all", f"a{n}", f"b{n}")
    ]
    train = (
        entries
        if job is recommendation.user_neighbours
        else [(feature, key, rating) for key, feature, rating in entries]
    )
    holdout = [(user_id, "last", 1, 2) for user_id in {row[0] for row in train}]
    data_dir = write_shop(
        data_root,
        tmp_path,
        {"reviews": make_review_rows([(*row, 1) for row in train] + holdout)},
    )
    expected = [
        (key, *ranked_neighbour)
        for key in ids
        for ranked_neighbour in enumerate(
            [other for other in ids if other != key][:50], 1
        )
    ]
    assert sorted(to_sorted_tuples(job(spark, data_dir).drop("score"))) == expected

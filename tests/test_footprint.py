"""Test the shuffle, storage and memory footprint of the large-data code paths on synthetic inputs."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starsift import workspace
from starsift.operators import joins, text_features
from starsift.operators.linalg import blocks, matrices
from starsift.operators.neighbours import (
    cell_tree,
    cooccurrence,
    copies,
    index,
    pairing,
    text,
    text_cells,
)
from starsift.operators.recommend import lists, neighbourhood, routing, split, study
from starsift.plans import serving
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_entry_df,
    create_df,
    to_sorted_tuples,
    create_vector_df,
    write_shop,
)


def spy_on(monkeypatch, target, name):
    """Wrap a function without changing its behaviour and return a list that records each call's positional args."""
    calls, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


@pytest.mark.parametrize("most_carried", [3, 2], ids=["all carried", "some looked up"])
def test_skips_join_when_frequent_features_can_be_inlined(
    spark, monkeypatch, most_carried
):
    for name, limit in {
        "MAX_RARE_HOLDERS": 15,
        "MAX_BROADCAST_ROWS": 0,
        "_MAX_CARRIED": most_carried,
    }.items():
        monkeypatch.setattr(cooccurrence, name, limit)
    rng = np.random.default_rng(0)
    is_rated = rng.random((150, 40)) < np.append([0.6, 0.5, 0.4], np.full(37, 0.03))
    ratings = is_rated * rng.choice([1.0, 4, 5], is_rated.shape)
    join_calls = spy_on(monkeypatch, cooccurrence, "skew_join")
    result = cooccurrence.find_cooccurrence_neighbours(
        create_entry_df(spark, ratings), 4, cooccurrence.COSINE
    )
    assert_same_rows(
        result.drop("dot"),
        brute_force.neighbours(brute_force.cosines(ratings), 4, positive_only=True),
    )
    joined_in_first_pass = any(
        key == "shorter" and "bar" not in pairs.columns
        for pairs, _, key, *_ in join_calls
    )
    assert joined_in_first_pass == (most_carried < 3)


def measure_peak_memory(compute):
    tracemalloc.start()
    try:
        return compute(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_inner_products_with_upper_bound_vector_do_not_densify_whole_matrix():
    n_texts, n_terms = 8000, 2000
    terms = np.random.default_rng(0).integers(n_terms, size=n_texts * 20)
    vectors = matrices.SparseRows.from_entries(
        np.arange(n_texts).repeat(20), terms, None, (n_texts, n_terms)
    )
    upper_bound = vectors.maxima(np.zeros(n_texts, int))
    dot_products, peak_bytes = measure_peak_memory(
        lambda: np.vstack(
            [block.values for block in vectors.inner_products(upper_bound)]
        )
    )
    np.testing.assert_allclose(dot_products, vectors.times(upper_bound.to_dense().T))
    assert peak_bytes < 8 * n_texts * n_terms / 5


def test_term_counting_limits_batch_size_without_changing_result(spark, monkeypatch):
    titles = [
        (str(n), " ".join(f"w{n * i % 7}" for i in range(n % 9))) for n in range(200)
    ]
    products = create_df(spark, titles, "parent_asin string, title string")
    config = text_features.FULL_TEXT
    products = products.selectExpr("*", "'' AS description", "'' AS features")
    expected = text_features.fit_tfidf(products, [], config).entries().toArrow()
    monkeypatch.setattr(text_features, "_TOKENS_AT_ONCE", 10)
    model = text_features.fit_tfidf(products, [], config)
    assert_same_rows(model.entries(), expected)
    batch_sizes = text_features._map_documents(
        model.documents,
        lambda batch: {"n": [len(batch["tokens"].flatten())]},
        "n bigint",
    )
    assert max(row.n for row in batch_sizes.collect()) < 10 + 8


def test_matches_are_grouped_by_slot_without_fingerprint_join(spark, monkeypatch):
    ratings = np.tile(np.eye(6) + 2 * np.eye(6, k=1), (5, 1))
    expand_calls = spy_on(monkeypatch, cooccurrence.DuplicateGroups, "hand_out")
    result = cooccurrence.find_cooccurrence_neighbours(
        create_entry_df(spark, ratings), 3, cooccurrence.COSINE
    )
    assert_same_rows(
        result.drop("dot"),
        brute_force.neighbours(brute_force.cosines(ratings), 3, positive_only=True),
    )
    assert [dict(matches.dtypes)["copy_key"] for _, matches in expand_calls] == [
        "bigint"
    ]


@pytest.fixture
def one_long_history(spark, monkeypatch):
    """Return ratings in which only the first user has a long history, as a NumPy array and a RatingMatrix."""
    for module in (lists, neighbourhood):
        monkeypatch.setattr(module, "MAX_SHORT_HISTORY", 10)
    matrix = 5 * np.eye(40) + 3 * np.eye(40, k=1)
    matrix[0, :30] = 4
    return matrix, lists.RatingMatrix(
        create_entry_df(spark, matrix).toDF("user_id", "parent_asin", "rating_sum"),
        30,
        40,
    )


def test_candidates_stay_packed_for_other_users_when_one_has_long_history(
    spark, monkeypatch, one_long_history
):
    (matrix, ratings), shuffle_calls = one_long_history, spy_on(
        monkeypatch, lists, "spread"
    )
    neighbours = spark.range(35).selectExpr(
        "id", "1 AS rank", "id + 5 AS neighbour", "1D AS score"
    )
    result = neighbourhood.recommend_by_items(ratings, neighbours, 3)
    scores = (matrix > 0) @ np.eye(40, k=5)
    assert_same_rows(
        result,
        brute_force.top_k_per_row(
            scores, 3, (scores > 0) & (matrix == 0), names=result.columns
        ),
    )
    assert {row.user_id for df, _ in shuffle_calls for row in df.collect()} == set(
        range(1, 40)
    )


def test_candidates_are_materialized_only_for_neighbours_of_long_history_user(
    spark, monkeypatch, one_long_history
):
    matrix, ratings = one_long_history
    long_history_calls = spy_on(
        monkeypatch, neighbourhood, "_recommend_with_long_histories"
    )
    neighbours = spark.range(1, 40).selectExpr(
        "id", "1 AS rank", "id - 1 AS neighbour", "1D AS score"
    )
    result = neighbourhood.recommend_by_users(ratings, neighbours, 3)
    scores = np.eye(40, k=-1) @ matrix
    assert_same_rows(
        result,
        brute_force.top_k_per_row(
            scores, 3, (scores > 0) & (matrix == 0), names=result.columns
        ),
    )
    assert [
        row.user_id for edges, *_ in long_history_calls for row in edges.collect()
    ] == [1]


def make_unit_vectors(n_points, n_dims):
    return (
        matrices.DenseRows(np.random.default_rng(0).random((n_points, n_dims)))
        .normalized()
        .values
    )


@pytest.fixture
def small_cells(monkeypatch):
    for name, limit in {
        "MIN_PRUNED_ROWS": 20,
        "CELL_ROWS": 20,
        "LEAF_ROWS": 10,
    }.items():
        monkeypatch.setattr(cell_tree, name, limit)


def test_queries_with_score_threshold_are_not_shuffled_to_cells(
    spark, monkeypatch, small_cells
):
    (query_vectors, corpus_vectors), shuffle_calls = np.split(
        make_unit_vectors(150, 6), [40]
    ), spy_on(monkeypatch, blocks, "by_number")
    queries = create_vector_df(spark, query_vectors, sparse=True).selectExpr(
        "*", "0.96D AS bar"
    )
    result = text.find_text_matches(
        queries, create_vector_df(spark, corpus_vectors, sparse=True), 3
    )
    assert_same_rows(
        result,
        brute_force.top_k_per_row(
            query_vectors @ corpus_vectors.T,
            3,
            query_vectors @ corpus_vectors.T >= 0.96,
        ),
    )
    assert sum(df.count() for df, *_ in shuffle_calls) == len(query_vectors) + len(
        corpus_vectors
    )


@pytest.mark.parametrize("by_items", [True, False], ids=["items", "users"])
def test_candidates_are_shuffled_once_for_all_neighbourhood_sizes(
    spark, monkeypatch, one_long_history, by_items
):
    (matrix, ratings), calls = one_long_history, spy_on(
        monkeypatch, neighbourhood, "_lists_by_size"
    )
    ranks = spark.range(40).selectExpr("id", "explode(array(1, 2, 3)) AS rank")
    neighbours = ranks.selectExpr(
        "*", "id - 2 * rank AS neighbour", "1D / rank AS score"
    ).where("neighbour >= 0")
    recommend_by_size = (
        neighbourhood.item_lists_by_size
        if by_items
        else neighbourhood.user_lists_by_size
    )
    result = recommend_by_size(ratings, neighbours, [1, 3], 15).toArrow()
    for size in (1, 3):
        weights = sum(np.eye(40, k=-2 * rank) / rank for rank in range(1, size + 1))
        scores = (matrix > 0) @ weights if by_items else weights @ matrix
        expected = brute_force.top_k_per_row(
            scores, 15, (scores > 0) & (matrix == 0), names=result.column_names[:4]
        )
        assert_same_rows(
            result.filter(pc.field("size") == size).drop_columns("size"), expected
        )
    assert len(calls) == 1


def test_neighbour_list_aggregation_reuses_join_shuffle(spark, monkeypatch, capsys):
    for name, limit in {"HARMLESS_KEY_ROWS": 0, "ROWS_PER_SALT": 5}.items():
        monkeypatch.setattr(joins, name, limit)
    seed_items = spark.range(30).selectExpr(
        "id AS user_id", "greatest(id - 20, 0) AS id"
    )
    ranks = spark.range(10).selectExpr("id", "explode(array(1, 2)) AS rank")
    neighbours = ranks.selectExpr("*", "id + rank AS neighbour").repartition(3)
    ratings = lists.RatingMatrix(seed_items.toDF("user_id", "parent_asin"), 1, 30)
    result = neighbourhood.recommend_by_content(seed_items, ratings, neighbours)
    expected = [
        (user, rank, max(user - 20, 0) + rank, 1, rank)
        for user in range(30)
        for rank in (1, 2)
    ]
    result.explain()
    assert not re.search(r"hashpartitioning\(id#\w+, \d", capsys.readouterr().out)
    assert sorted(result.collect()) == expected


@pytest.fixture
def small_study(spark):
    """Return a training matrix with many ties and its Experiment. User ``u007`` corresponds to row 7."""
    matrix = 5.0 * (np.random.default_rng(0).random((30, 12)) < 0.2)
    matrix[np.arange(30), np.arange(30) % 12] = 5
    user_expr = "format_string('u%03d', id) AS user_id"
    columns = (
        user_expr,
        "feature AS parent_asin",
        "value AS rating",
        "13 * id + feature AS line_no",
        "feature AS ts",
    )
    ratings = create_entry_df(spark, np.column_stack([matrix, np.ones(30)])).selectExpr(
        *columns
    )
    return matrix, study.Experiment(
        split.split_by_time(ratings), None, study.ExperimentConfig(k=3, neighbours=4)
    )


def user_based_recommendations(matrix):
    neighbours = brute_force.neighbours(
        brute_force.cosines(matrix), 4, positive_only=True
    )
    weights = np.zeros((30, 30))
    weights[neighbours["id"], neighbours["neighbour"]] = neighbours["score"]
    scores = weights @ matrix
    names = ("user_id", "rank", "parent_asin", "score")
    top_k = brute_force.top_k_per_row(
        scores, 3, (scores > 0) & (matrix == 0), names=names
    )
    return top_k.set_column(
        0, "user_id", [[f"u{row:03d}" for row in top_k["user_id"].to_pylist()]]
    )


def test_user_knn_stores_numeric_ids_and_returns_original_ids(small_study):
    matrix, experiment = small_study
    assert_same_rows(
        experiment.recommend(routing.USER_KNN), user_based_recommendations(matrix)
    )
    assert "string" not in dict(experiment.user_neighbours.dtypes).values()


@pytest.mark.parametrize(
    "most_rare", [15, 150], ids=["signed ratings of best sellers", "sets without any"]
)
def test_large_query_set_generates_and_ranks_pairs_in_same_task(
    spark, monkeypatch, most_rare
):
    for name, limit in {
        "MAX_RARE_HOLDERS": most_rare,
        "MAX_BROADCAST_ROWS": 0,
        "_MAX_WHOLE_PROBE": 20,
    }.items():
        monkeypatch.setattr(cooccurrence, name, limit)
    monkeypatch.setattr(pairing, "_PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(1)
    is_rated = rng.random((150, 40)) < np.append([0.6, 0.5, 0.4], np.full(37, 0.03))
    is_rated[7] = True
    ratings = is_rated
    metric = cooccurrence.JACCARD
    reference_fn = brute_force.jaccards
    if most_rare < len(is_rated):
        ratings = is_rated * rng.choice([-3, 2.5, 5, 5], is_rated.shape)
        metric = cooccurrence.COSINE
        reference_fn = brute_force.cosines
    shuffle_calls = spy_on(monkeypatch, cooccurrence, "spread")
    result = cooccurrence.find_cooccurrence_neighbours(
        create_entry_df(spark, ratings), 4, metric
    )
    assert_same_rows(
        result.drop("dot"),
        brute_force.neighbours(reference_fn(ratings), 4, positive_only=True),
    )
    assert not any("m_slot" in df.columns for df, *_ in shuffle_calls)


def test_small_query_set_does_not_collect_candidates_on_one_worker(spark, monkeypatch):
    for name, limit in {"MAX_RARE_HOLDERS": 15, "MAX_BROADCAST_ROWS": 0}.items():
        monkeypatch.setattr(cooccurrence, name, limit)
    rng = np.random.default_rng(1)
    is_rated = rng.random((150, 40)) < np.append([0.6, 0.5, 0.4], np.full(37, 0.03))
    is_rated[7] = True
    ratings = is_rated * rng.choice([1, 2.5, 5], is_rated.shape)
    pairing_calls = spy_on(monkeypatch, cooccurrence, "best_partners")
    result = cooccurrence.find_cooccurrence_neighbours(
        create_entry_df(spark, ratings), 4, cooccurrence.COSINE, only=[7, 8]
    )
    expected = brute_force.neighbours(
        brute_force.cosines(ratings), 4, positive_only=True
    )
    assert_same_rows(result.drop("dot"), expected.filter(pc.field("id").isin([7, 8])))
    assert not pairing_calls


def test_routing_materializes_neighbours_only_for_warm_users(monkeypatch, small_study):
    (matrix, experiment), store_calls = small_study, spy_on(monkeypatch, study, "store")
    warm_users = np.flatnonzero((matrix > 0).sum(axis=1) >= 3)
    expected = user_based_recommendations(matrix).drop_columns("score")
    routed = routing.explode_recommendations(
        experiment.routed([routing.POPULARITY, routing.USER_KNN])
    ).where("source = 'model'")
    is_warm_user = pc.field("user_id").isin([f"u{row:03d}" for row in warm_users])
    assert_same_rows(
        routed.select(expected.column_names), expected.filter(is_warm_user)
    )
    assert [
        df.select("id").distinct().count()
        for (df,) in store_calls
        if "neighbour" in df.columns
    ] == [len(warm_users)]


def test_candidate_partitions_scale_with_user_count_regardless_of_session_config(spark):
    n_users = 30 * lists.USERS_PER_TALLY
    ratings = lists.RatingMatrix(
        spark.range(n_users).selectExpr("id AS user_id", "0 AS parent_asin"), 1, n_users
    )
    candidates = ratings.table.selectExpr(
        "user_id", "array((1 AS parent_asin, 1D AS score)) AS offers"
    )
    partition_sizes = (
        lists.aggregate_unseen_candidates(candidates, ratings, [])
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert (
        partition_sizes.sum() == n_users
        and partition_sizes.max() < 1.2 * lists.USERS_PER_TALLY
    )


def test_texts_are_assigned_to_balanced_cells_without_sorting_vectors(
    spark, monkeypatch
):
    points = np.eye(4)[np.minimum(np.arange(100) % 10, 3)]
    vectors = create_vector_df(spark, points, sparse=True).selectExpr(
        "format_string('é%02d', id) AS id", "vector"
    )
    sort_calls = spy_on(monkeypatch, text_cells, "with_position")
    assignments = text_cells.arrange_texts(vectors.repartition(3), 100, 7).toArrow()
    assert not any("vector" in df.columns for df, _ in sort_calls)
    sorted_assignments = assignments.sort_by(
        [("shelf", "ascending"), ("id", "ascending")]
    )
    assert sorted_assignments["cell"].to_pylist() == [
        position * 7 // 100 for position in range(100)
    ]


def measure_stored_bytes(spark, monkeypatch, compute):
    """Return the result of ``compute`` and the bytes it wrote, using a directory that no other session writes to."""
    workspace.shared_dir(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    monkeypatch.setattr(workspace, "shared_dir", lambda _: str(checkpoint_dir))
    existing = set(checkpoint_dir.iterdir())
    result = compute()
    return result, sum(
        file.stat().st_size
        for path in set(checkpoint_dir.iterdir()) - existing
        for file in path.rglob("part-*")
    )


def test_tokens_are_stored_in_less_than_two_bytes_each(spark, monkeypatch):
    rng = np.random.default_rng(0)
    words = rng.choice(
        [f"w{n}" for n in rng.choice(10**8, 500, replace=False)], (3000, 100)
    )
    rows = [(str(n), "", " ".join(doc_words)) for n, doc_words in enumerate(words)]
    products = create_df(
        spark, rows, "parent_asin string, title string, description string"
    )
    model, n_bytes = measure_stored_bytes(
        spark,
        monkeypatch,
        lambda: text_features.fit_tfidf(products, [], text_features.COMPACT_TEXT),
    )
    assert model.vocabulary.selectExpr("count(*)", "sum(total_count)").first() == (
        500,
        300_000,
    )
    assert 0 < n_bytes < 2 * 300_000


@pytest.mark.parametrize("method", [routing.ITEM_KNN, routing.CONTENT])
def test_full_model_is_filtered_to_rated_items_for_small_user_set(
    spark, monkeypatch, small_study, method
):
    (matrix, experiment), users = small_study, create_df(
        spark, [("u007",)], "user_id string"
    )
    monkeypatch.setattr(study, "MAX_BROADCAST_ROWS", 20, raising=False)
    model = spark.range(12).selectExpr(
        "id", "1 AS rank", "id + 20 AS neighbour", "1D AS score"
    )
    experiment.item_neighbours = experiment.content_neighbours = model
    candidate_calls = spy_on(monkeypatch, neighbourhood, "offer_neighbours")
    rated_items = np.flatnonzero(matrix[7])
    result = experiment.recommend(method, users=users, whole_models=True).orderBy(
        "rank"
    )
    assert [row.parent_asin for row in result.collect()] == list(rated_items[:3] + 20)
    assert [
        {row.id for row in neighbours.collect()}
        for _, neighbours, *_ in candidate_calls
    ] == [set(rated_items)]


def test_user_and_product_requests_share_one_text_search(
    spark, monkeypatch, data_root, tmp_path
):
    titles = {"a": "red lamp", "b": "red cable", "c": "cable", "d": "mouse"}
    interactions = [("u", "a"), ("u", "d"), ("v", "b"), ("v", "c")]
    tables = {
        "reviews": [
            dict(line_no=n, user_id=u, parent_asin=p, rating=5)
            for n, (u, p) in enumerate(interactions)
        ],
        "products": [
            dict(line_no=n, parent_asin=p, title=title)
            for n, (p, title) in enumerate(titles.items())
        ],
    }
    monkeypatch.setattr(serving, "ROUTED_METHODS", [routing.CONTENT])
    data_dir = write_shop(data_root, tmp_path, tables)
    search_calls = spy_on(monkeypatch, study, "text_neighbours")
    responses = serving.serve_recommendation_requests(
        spark, data_dir, ["u"], ["b"], n_similar=1
    )
    assert to_sorted_tuples(responses.drop("score")) == [
        (1, routing.CONTENT, 1, "b"),
        (2, "similar_items", 1, "c"),
    ]
    assert len(search_calls) == 1


def test_tile_partitions_scale_with_cell_count_regardless_of_session_config(
    spark, monkeypatch
):
    for name, value in {
        "TILE_PROBES": 20,
        "TILE_MEMBERS": 20,
        "shuffle_width": lambda _: 1,
    }.items():
        monkeypatch.setattr(blocks, name, value)
    df = spark.range(240).selectExpr("id", "int(id % 24) AS cell")

    def count_tile_rows(probes, members):
        return pa.table(
            {
                "task": [TaskContext.get().partitionId()],
                "n": [len(probes) + len(members)],
            }
        )

    tile_sizes = blocks.map_tiles(
        df, df, [(10, 10)] * 24, count_tile_rows, "task int, n int"
    ).toPandas()
    assert (
        tile_sizes["n"].sum() == 480
        and tile_sizes.groupby("task")["n"].sum().max() <= 40
    )


def test_rating_prediction_avoids_resplitting_and_user_id_lookup(
    monkeypatch, small_study
):
    (matrix, experiment), join_calls = small_study, spy_on(
        monkeypatch, cooccurrence, "skew_join"
    )
    experiment.test = experiment.test.withColumn("parent_asin", F.lit(3).cast("bigint"))
    neighbours = brute_force.neighbours(
        brute_force.cosines(matrix), 4, positive_only=True
    )
    weights = np.zeros((30, 30))
    weights[neighbours["id"], neighbours["neighbour"]] = neighbours["score"]
    result = experiment.predictions(routing.USER_KNN).toArrow().sort_by("user_id")
    assert result["n_support"].to_pylist() == list(
        (weights * matrix[:, 3] > 0).sum(axis=1)
    )
    assert {row.item_reviews for row in experiment.cases.collect()} == {
        (matrix[:, 3] > 0).sum()
    }
    assert "train" not in vars(experiment) and "m_slot" not in [
        key for _, _, key, *_ in join_calls
    ]


def test_rating_lookup_skips_neighbours_that_cannot_have_rated_the_item(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbourhood, "HARMLESS_KEY_ROWS", 0, raising=False)
    matrix = np.eye(50)[np.arange(200) % 50] * (1 + np.arange(200) % 5)[:, None]
    ratings = lists.RatingMatrix(
        create_entry_df(spark, matrix).toDF("user_id", "parent_asin", "rating_sum"),
        1,
        200,
    )
    ranks = spark.range(200).selectExpr("id", "explode(sequence(1, 20)) AS rank")
    neighbours = ranks.selectExpr(
        "*", "(id + rank) % 200 AS neighbour", "0.5D AS score"
    )
    cases = spark.range(200).selectExpr(
        "id AS user_id", "if(id < 150, (id + 7) % 50, 99) AS parent_asin", "5D rating"
    )
    lookup_calls = spy_on(monkeypatch, neighbourhood, "_with_ratings")
    result = (
        neighbourhood.predict_by_users(cases, ratings, neighbours)
        .orderBy("user_id")
        .collect()
    )
    expected = [(1 + (user + 7) % 5, 1) for user in range(150)] + [(3, 0)] * 50
    assert [(row.predicted, row.n_support) for row in result] == expected
    assert [df.count() < 200 for df, *_ in lookup_calls] == [True]


@pytest.fixture
def small_batches(spark):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 30)
    yield
    spark.conf.set(conf_key, original_value)


@pytest.mark.parametrize(
    "n_carried", [1, 16], ids=["a long probe", "many best sellers"]
)
def test_pairing_task_does_not_buffer_all_postings_or_partial_products(
    spark, monkeypatch, small_batches, n_carried
):
    monkeypatch.setattr(pairing, "task_slots", lambda _: 1)
    monkeypatch.setattr(pairing, "_PAIRS_AT_ONCE", 2000)
    n_features = 1000
    n_members = 200
    peak_bytes = spark.sparkContext.accumulator(0)

    def score(dot, *_):
        peak_bytes.add(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return dot

    def start_tracing():
        pa.array(np.zeros(1))  # Trigger Arrow's lazy imports before tracing starts.
        tracemalloc.start()
        return score

    class TracedScorer:
        """Start memory tracing when unpickled, which happens before the task reads any rows."""

        def __reduce__(self):
            return start_tracing, ()

    postings = spark.range(n_features * n_members).selectExpr(
        f"id DIV {n_members} AS feature",
        f"id % {n_members} AS slot",
        "1D AS energy",
        f"1D + id % {n_members} AS value",
        f"map_from_arrays(sequence(-{n_carried}L, -1L), array_repeat(2D, {n_carried})) AS carried",
    )
    result = pairing.best_partners(
        postings.where("slot = 0"), postings, 1, 3, TracedScorer()
    ).collect()
    expected = [
        (rank, n_members - rank, n_features * (n_members - rank + 1) + 4 * n_carried)
        for rank in (1, 2, 3)
    ]
    assert sorted((row.rank, row.m_slot, row.dot) for row in result) == expected
    assert 0 < peak_bytes.value < 50 * n_features * n_members


def test_posting_lists_spanning_multiple_batches_yield_exact_neighbours(
    spark, monkeypatch, small_batches
):
    for name, limit in {"MAX_RARE_HOLDERS": 15, "MAX_BROADCAST_ROWS": 0}.items():
        monkeypatch.setattr(cooccurrence, name, limit)
    monkeypatch.setattr(pairing, "task_slots", lambda _: 2)
    monkeypatch.setattr(pairing, "_PAIRS_AT_ONCE", 60)
    rng = np.random.default_rng(2)
    is_rated = rng.random((120, 200)) < np.append([0.6, 0.5, 0.4], np.full(197, 0.04))
    ratings = is_rated * rng.choice([-3, 2.5, 5, 5, 5, 5], is_rated.shape)
    result = cooccurrence.find_cooccurrence_neighbours(
        create_entry_df(spark, ratings), 4, cooccurrence.COSINE
    )
    assert_same_rows(
        result.drop("dot"),
        brute_force.neighbours(brute_force.cosines(ratings), 4, positive_only=True),
    )

"""Check that operators that split hot keys return the same rows as their standard equivalents."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starsift.operators import joins, lookups, ranking, search
from starsift.operators.neighbours import cooccurrence
from starsift.operators.ranking import with_position
from starsift.operators.recommend import neighbourhood
from starsift.operators.recommend.lists import RatingMatrix
from starsift.plans import catalogue, catalogue_sql, charts, recommendation
from starsift.plans.shop import Shop
from tests import brute_force
from tests.support import assert_same_rows, create_entry_df, create_df, run_sql


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned as they would be at scale."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def make_skewed_df(spark):
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 101 END AS key"
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_standard_join(spark, monkeypatch, many_partitions, how):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    facts = make_skewed_df(spark)
    lookup = create_df(
        spark, [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key bigint, name string"
    )
    assert_same_rows(
        joins.skew_join(facts, lookup, "key", "id", how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize(
    "sizes",
    [[(0, 1500)], [(3, 10**6), (777, 90)], []],
    ids=["true", "misleading", "none"],
)
def test_precomputed_key_sizes_avoid_extra_scan_without_changing_result(
    spark, monkeypatch, many_partitions, sizes
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    facts = make_skewed_df(spark)
    lookup = create_df(spark, [(0, "a"), (0, "b"), (3, "c")], "key bigint, name string")
    rows_read = spark.sparkContext.accumulator(0)
    key_sizes = create_df(spark, sizes, "key bigint, n bigint")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    joined = joins.skew_join(
        facts.mapInArrow(count_rows, facts.schema),
        lookup,
        "key",
        "id",
        "left",
        key_sizes=key_sizes,
    )
    assert_same_rows(joined, facts.join(lookup, "key", "left"))
    assert rows_read.value == 3000


def test_salting_spreads_hot_key_across_partitions(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    joined = joins.skew_join(
        make_skewed_df(spark), spark.range(101).toDF("key"), "key", "id", "left"
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_top_candidates_of_hot_feature_are_spread_across_partitions(
    spark, monkeypatch, many_partitions
):
    """40% of users rated the hot product. The first user rated nothing else, so is the nearest neighbour of them all."""
    ratings = np.column_stack([np.arange(500) < 200, np.diag(np.arange(500) / 100)])
    entries = create_entry_df(spark, ratings)
    hot_key_stats = {}
    for threshold_name in ("MAX_BROADCAST_ROWS", "HARMLESS_KEY_ROWS"):
        monkeypatch.setattr(joins, threshold_name, 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(cooccurrence, "MAX_RARE_HOLDERS", 50)

    def spy_skew_join(facts, lookup, key, *args, **kwargs):
        joined = joins.skew_join(facts, lookup, key, *args, **kwargs)
        by_key = joined.withColumn("part", F.spark_partition_id()).groupBy(key)
        hot_key_row = (
            by_key.agg(F.count("*").alias("n"), F.count_distinct("part"))
            .orderBy(F.desc("n"))
            .first()
        )
        hot_key_stats[str(key)] = hot_key_row[-2:]
        return joined

    for module in (cooccurrence, neighbourhood):
        monkeypatch.setattr(module, "skew_join", spy_skew_join)
    expected = brute_force.neighbours(
        brute_force.cosines(ratings), 3, positive_only=True
    )
    assert_same_rows(
        cooccurrence.find_cooccurrence_neighbours(entries, 3, cooccurrence.COSINE).drop(
            "dot"
        ),
        expected,
    )
    cases = spark.range(200).selectExpr(
        "id AS user_id", "0L AS parent_asin", "5D AS rating"
    )
    rating_matrix = RatingMatrix(
        entries.toDF("user_id", "parent_asin", "rating_sum"), 2, 500
    )
    predictions = neighbourhood.predict_by_users(
        cases, rating_matrix, spark.createDataFrame(expected)
    ).collect()
    assert [(row.predicted, row.n_support) for row in predictions] == [(1, 3)] * 200
    for key in (
        "shorter",
        ["longer", "feature"],
        "m_slot",
        ["neighbour", "parent_asin"],
    ):
        n_rows, n_partitions = hot_key_stats[str(key)]
        assert n_rows >= 190 and n_partitions >= 5


@pytest.mark.parametrize("within", [[], ["key"]])
def test_with_position_matches_row_number_across_partitions(
    spark, many_partitions, within
):
    df = make_skewed_df(spark).dropna()
    order_by = [F.desc(F.hash("id") % 10), "id"]
    expected = df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert_same_rows(with_position(df, order_by, within), expected)


def test_top_n_with_tree_merge_matches_standard_top_n(spark, monkeypatch):
    df = make_skewed_df(spark)
    order_by = [F.desc("key"), F.hash("id")]
    expected = ranking.top_n_global(df, order_by, 100)
    monkeypatch.setattr(ranking, "MAX_MERGED_ROWS", 200)
    assert_same_rows(ranking.top_n_global(df, order_by, 100), expected)


def test_lowest_n_handles_keys_exceeding_double_precision(spark):
    actual = ranking.lowest_n_by_key(spark.range(2**62, 2**62 + 5000), "id", 300)
    assert sorted(actual.collect()) == [(2**62 + n, n + 1) for n in range(300)]


def test_paginated_review_history_join_matches_sql(
    spark, odd_shop, monkeypatch, many_partitions
):
    monkeypatch.setattr(lookups, "_PAGES_PER_TASK", 1)
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 1)
    shop = Shop(spark, odd_shop)
    actual = lookups.get_review_histories(
        shop.table("lookups"), shop.reviews, page_rows=3
    )
    assert_same_rows(actual, run_sql(odd_shop, catalogue_sql.USER_REVIEW_HISTORY))


def test_keyword_search_via_ngram_join_matches_sql(spark, odd_shop):
    shop = Shop(spark, odd_shop)
    actual = search.keyword_search_batch(
        shop.products, shop.table("search_terms"), max_scanned=3
    )
    assert_same_rows(actual, run_sql(odd_shop, catalogue_sql.KEYWORD_SEARCH_BATCH))


def test_recent_reviews_applies_group_limit_before_shuffle(spark, odd_shop, capsys):
    assert "row_number(), 5, Partial" in get_query_plan(
        catalogue.recent_reviews(spark, odd_shop), capsys
    )


def test_holdout_split_avoids_window_functions(spark, odd_shop, capsys):
    assert "Window" not in get_query_plan(
        recommendation.holdout_split(spark, odd_shop), capsys
    )


def test_filters_and_projections_are_pushed_down(spark, odd_shop, capsys):
    plan = get_query_plan(charts.reviews_per_year(spark, odd_shop), capsys)
    assert "ReadSchema: struct<parent_asin:string,ts:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(parent_asin), IsNotNull(ts)]" in plan

"""Check that results for requested ids match a full run and are served from the stored tables."""

import logging
import re

import pyarrow.compute as pc
import pytest

from starsift.plans import (
    catalogue,
    recommendation,
    recommendation_sql,
    serving,
    tables,
)
from tests.support import assert_same_rows, run_sql, to_sorted_tuples, write_shop


@pytest.mark.parametrize(
    "name",
    [
        "item_neighbours",
        "user_neighbours",
        "content_neighbours",
        "rec_item_knn",
        "rec_routed",
    ],
)
def test_results_for_requested_ids_match_full_run(spark, odd_shop, name):
    full_result = run_sql(odd_shop, getattr(recommendation_sql, name.upper()))
    ids = sorted(set(full_result[0].to_pylist()))[1::9]
    actual = getattr(recommendation, name)(
        spark, odd_shop, only=[*ids, *ids, "unknown"]
    )
    assert_same_rows(actual, full_result.filter(pc.field(0).isin(ids)))


def test_random_recommendations_are_determined_by_seed(spark, odd_shop):
    default_recs = to_sorted_tuples(recommendation.rec_random(spark, odd_shop))
    user_id = default_recs[0][0]
    user_recs = [row for row in default_recs if row[0] == user_id]
    assert (
        to_sorted_tuples(recommendation.rec_random(spark, odd_shop, only=[user_id]))
        == user_recs
    )
    assert (
        to_sorted_tuples(
            recommendation.rec_random(spark, odd_shop, only=[user_id], seed=7)
        )
        != user_recs
    )


def test_single_user_latent_recommendations_match_full_run(spark, odd_shop):
    full_result = recommendation.rec_latent_factors(spark, odd_shop, width=8).toArrow()
    user_id = full_result["user_id"][0].as_py()
    actual = recommendation.rec_latent_factors(spark, odd_shop, width=8, only=[user_id])
    assert_same_rows(actual, full_result.filter(pc.field("user_id") == user_id))


def test_requests_are_served_from_stored_tables_only(
    spark, data_root, odd_shop, tmp_path, caplog, capsys
):
    store_dir = str(tmp_path / "stored")
    product = run_sql(odd_shop, "SELECT mode(parent_asin) FROM reviews")[0][0].as_py()
    tables.load_query_tables(spark, odd_shop, store_dir)
    requests_dir = write_shop(
        data_root, tmp_path, {"lookups": [{"lookup_id": 1, "parent_asin": product}]}
    )
    with caplog.at_level(logging.INFO, "starsift"):
        responses = serving.serve_catalogue_requests(
            spark, requests_dir, store_dir, load=False
        )
    counts = dict(to_sorted_tuples(responses.groupBy("question").count()))
    assert (counts["info"], counts["recent"], counts["stats"]) == (1, 5, 1)
    logged_counts = {
        name: int(n_rows)
        for name, n_rows in re.findall(
            r"Question (\w+): rows=(\d+), seconds=\d", caplog.text
        )
    }
    assert logged_counts == counts | {"history": 0, "search": 0}

    lookups_df = spark.read.parquet(f"{requests_dir}/lookups.parquet")
    serving._filter_requested_keys(
        spark.read.parquet(f"{store_dir}/reviews"), lookups_df, "parent_asin"
    ).explain("formatted")
    assert f"EqualTo(parent_asin,{product})" in capsys.readouterr().out


def test_keyword_search_does_not_shuffle_description_column(spark, odd_shop, capsys):
    catalogue.keyword_search(spark, odd_shop).explain("formatted")
    exchanges = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert exchanges and not any(
        re.search(r"\bdescription#", exchange) for exchange in exchanges
    )

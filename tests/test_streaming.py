"""Tests that each streaming job matches its batch result despite late files, duplicate deliveries and a crash."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.plans import catalogue_sql, shop_sql, tables_sql
from starsift.streaming import jobs, jobs_sql
from tests.support import assert_same_rows, run_sql

REVIEWS_PER_DAY_SQL = f"""
SELECT ts::DATE AS review_date, count(*) AS n_reviews, avg(rating) AS avg_rating
FROM ({shop_sql.CLEAN_FEED}) WHERE ts IS NOT NULL GROUP BY ALL
"""

STREAMS = {
    jobs.stream_append_reviews: ("review_feed", shop_sql.CLEAN_FEED),
    jobs.stream_user_features: (
        "review_feed",
        shop_sql.user_features_sql(shop_sql.CLEAN_FEED),
    ),
    jobs.stream_reviews_per_day: ("review_feed", REVIEWS_PER_DAY_SQL),
    jobs.stream_product_features: ("reviews", tables_sql.PRODUCT_FEATURES),
    jobs.stream_recent_reviews: (
        "reviews",
        f"SELECT * EXCLUDE text FROM ({catalogue_sql.RECENT_REVIEWS})",
    ),
    jobs.stream_recommendations: ("review_feed", jobs_sql.STREAM_RECOMMENDATIONS),
}


def delete_last_commit(out_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit, forcing a replay."""
    last_commit = max(out_dir.glob("*_progress/commits/[0-9]"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_after_crash(spark, odd_shop, tmp_path, job):
    source_name, query = STREAMS[job]
    source = pq.read_table(f"{odd_shop}/{source_name}.parquet")
    batches = [
        source.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(source.num_rows), 3
        )
    ]
    if source_name == "review_feed":
        batches[2] = pa.concat_tables([batches[2], batches[0]])
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    landing_dir.mkdir()
    job_kwargs = (
        {"data_dir": odd_shop}
        if job in (jobs.stream_product_features, jobs.stream_recommendations)
        else {}
    )
    run_job = partial(
        job,
        spark,
        landing_dir=str(landing_dir),
        out_dir=str(out_dir),
        files_per_batch=1,
        **job_kwargs,
    )

    pq.write_table(batches[0], landing_dir / "0.parquet")
    pq.write_table(batches[1], landing_dir / "1.parquet")
    assert run_job().count() > 0
    delete_last_commit(out_dir)
    pq.write_table(batches[2], landing_dir / "2.parquet")
    assert_same_rows(run_job(), run_sql(odd_shop, query))

"""Explicit table schemas, which avoid a schema inference scan and catch schema drift early."""

_REVIEW_FIELDS = (
    "user_id string, parent_asin string, rating double, title string, text string, "
    "ts timestamp, helpful_vote bigint, verified_purchase boolean"
)

REVIEWS = f"line_no bigint, {_REVIEW_FIELDS}"
REVIEW_FEED = f"feed_id bigint, received_at timestamp, {_REVIEW_FIELDS}"
PRODUCTS = (
    "line_no bigint, parent_asin string, title string, description array<string>, main_category string, "
    "features array<string>, store string, price string, bought_together string"
)
DUMP_LINES = "line_no bigint, raw_line string"
TIMING_RUNS = "method_name string, dataset_size bigint, param string, time_sec double"

# Embeddings are intentionally omitted because they may be single or double precision.
SCHEMAS_BY_TABLE = {
    "reviews": REVIEWS,
    "review_feed": REVIEW_FEED,
    "products": PRODUCTS,
    "review_lines": DUMP_LINES,
    "product_lines": DUMP_LINES,
    "timing_runs": TIMING_RUNS,
    "lookups": "lookup_id bigint, parent_asin string, user_id string",
    "search_terms": "term_id bigint, keyword string",
    "stop_words": "word string",
}

# Stored tables that are updated in place.
MERGEABLE_PRODUCTS = (
    "parent_asin string, title string, description array<string>, main_category string, "
    "features array<string>, store string, price double, bought_together string, status string"
)
MERGEABLE_FEATURES = (
    "parent_asin string, main_category string, title string, n_reviews bigint, avg_rating double, "
    "avg_helpful double, star_1 bigint, star_2 bigint, star_3 bigint, star_4 bigint, star_5 bigint, "
    "rating_sum double, n_voted bigint, vote_sum double, status string"
)

"""DuckDB SQL for the cleaned tables that the other reference queries build on."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CLEAN_REVIEWS = """
SELECT *
    REPLACE (if(isfinite(rating), rating, NULL) AS rating, coalesce(title, '') AS title, coalesce(text, '') AS text)
FROM reviews WHERE parent_asin IS NOT NULL
"""

CLEAN_FEED = """
SELECT DISTINCT *
    REPLACE (if(isfinite(rating), rating, NULL) AS rating, coalesce(title, '') AS title, coalesce(text, '') AS text)
FROM review_feed WHERE parent_asin IS NOT NULL
"""

RATED_REVIEWS = (
    f"SELECT * FROM ({CLEAN_REVIEWS}) WHERE user_id IS NOT NULL AND rating IS NOT NULL"
)

VALID_EMBEDDINGS = """
SELECT vec_id, embedding::DOUBLE[] AS vector, label FROM embeddings
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
"""


def clean_products_sql(products: str, reviews: str) -> str:
    """Build the SQL that cleans and deduplicates reviewed products; each argument is a table name or subquery."""
    return rf"""
    SELECT parent_asin, line_no, coalesce(title, '') AS title, coalesce(description, []) AS description,
        coalesce(main_category, '') AS main_category, features, coalesce(store, '') AS store,
        if(regexp_full_match(shown, '{DECIMAL_PATTERN}') AND isfinite(amount), amount, NULL) AS price, bought_together
    FROM (
        SELECT *, regexp_replace(translate(price, '$,', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS shown,
            try_cast(shown AS DOUBLE) AS amount
        FROM {products} WHERE parent_asin IN (SELECT parent_asin FROM {reviews})
        QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY line_no) = 1
    )
    """


def product_features_sql(products: str, reviews: str) -> str:
    """Build the SQL for per-product features from queries for cleaned products and cleaned reviews."""
    star_counts = ", ".join(
        f"count(*) FILTER (rating = {rating}) AS star_{rating}"
        for rating in range(1, 6)
    )
    return f"""
    SELECT parent_asin, p.main_category, p.title, count(rating) AS n_reviews, coalesce(avg(rating), 0) AS avg_rating,
        coalesce(avg(helpful_vote), 0) AS avg_helpful, {star_counts}
    FROM ({products}) p JOIN ({reviews}) r USING (parent_asin) GROUP BY ALL
    """


def user_features_sql(reviews: str) -> str:
    """Build the SQL for per-user features from a query for cleaned reviews."""
    return f"""
    SELECT user_id, count(rating) AS n_reviews, avg(rating) AS avg_rating,
        count(*) FILTER (verified_purchase) / count(*) AS pct_verified, avg(coalesce(helpful_vote, 0)) AS avg_helpful
    FROM ({reviews}) WHERE user_id IS NOT NULL GROUP BY user_id
    """


def parse_records_sql(lines_table: str) -> str:
    """Build the SQL that parses each dump line into ``record``, which is null unless the line is a JSON object."""
    return f"""
    SELECT line_no, if(json_type(try_cast(raw_line AS JSON)) = 'OBJECT', try_cast(raw_line AS JSON), NULL) AS record
    FROM {lines_table}
    """


def _json_string_sql(key: str) -> str:
    return f"if(json_type(record, '$.{key}') = 'VARCHAR', record ->> '{key}', NULL) AS {key}"


def _json_string_list_sql(key: str) -> str:
    return f"""CASE json_type(record, '$.{key}') WHEN 'VARCHAR' THEN [record ->> '{key}']
        WHEN 'ARRAY' THEN (record -> '{key}')::VARCHAR[] END AS {key}"""


CLEAN_PRODUCTS = clean_products_sql("products", "reviews")

NEWER_REVIEWS = rf"""
SELECT user_id, parent_asin, if(isfinite(rating), rating, NULL) AS rating, coalesce(title, '') AS title,
    coalesce(text, '') AS text, timezone('UTC', if(year(written) BETWEEN 1678 AND 2261, written, NULL)) AS ts,
    if(regexp_full_match(votes, '[+-]?[0-9]+'), try_cast(votes AS BIGINT), NULL) AS helpful_vote, verified_purchase
FROM (
    SELECT {_json_string_sql("user_id")}, {_json_string_sql("parent_asin")}, {_json_string_sql("title")}, {_json_string_sql("text")},
        try_cast(record ->> 'rating' AS DOUBLE) AS rating, record ->> 'helpful_vote' AS votes,
        record ->> 'timestamp' AS moment,
        CASE WHEN json_type(record, '$.timestamp') LIKE '%BIGINT' THEN try(epoch_ms(moment::BIGINT))
            WHEN regexp_full_match(moment, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?)?')
            THEN try_cast(moment AS TIMESTAMP) END AS written,
        if(json_type(record, '$.verified_purchase') = 'BOOLEAN', (record ->> 'verified_purchase') = 'true', NULL)
            AS verified_purchase
    FROM ({parse_records_sql("review_lines")})
) WHERE parent_asin IS NOT NULL
"""

_NEWER_LISTINGS = f"""
SELECT line_no, {_json_string_sql("parent_asin")}, {_json_string_sql("title")}, {_json_string_list_sql("description")}, {_json_string_sql("main_category")},
    {_json_string_list_sql("features")}, {_json_string_sql("store")}, record ->> 'price' AS price, {_json_string_sql("bought_together")}
FROM ({parse_records_sql("product_lines")})
"""

NEWER_PRODUCTS = f"SELECT * EXCLUDE line_no FROM ({clean_products_sql(f'({_NEWER_LISTINGS})', f'({NEWER_REVIEWS})')})"

"""DuckDB reference queries for the chart jobs."""

RATING_DISTRIBUTION = """
SELECT rating, count(*) AS n_reviews FROM reviews WHERE parent_asin IS NOT NULL AND isfinite(rating) GROUP BY rating
"""

REVIEWS_PER_YEAR = """
SELECT year(make_timestamp(epoch_us(ts)))::INT AS year, count(*) AS n_reviews
FROM reviews WHERE parent_asin IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

ACTIVITY_HISTOGRAMS = """
WITH counts AS (
    SELECT 'user' AS entity, count(*) AS n FROM reviews
    WHERE parent_asin IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
    UNION ALL SELECT 'product', count(*) FROM reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin
), bins AS (
    SELECT entity, min(n) - if(min(n) = max(n), 0.5, 0)::DOUBLE AS low, greatest(max(n) - min(n), 1) AS span,
        unnest(range(1, 51))::INT AS bin
    FROM counts GROUP BY entity
)
SELECT entity, bin, low + (bin - 1) * span / 50 AS bin_start, low + bin * span / 50 AS bin_end,
    count(*) FILTER (least(50, 1 + floor(50 * (n - low) / span)) = bin) AS n_ids
FROM bins JOIN counts USING (entity) GROUP BY entity, bin, low, span
"""

TIMING_SERIES = """
SELECT method_name, count(*) AS n_points, list(dataset_size ORDER BY dataset_size, time_sec) AS sizes,
    list(time_sec ORDER BY dataset_size, time_sec) AS seconds
FROM timing_runs WHERE method_name != '' AND dataset_size IS NOT NULL AND isfinite(time_sec) GROUP BY method_name
"""

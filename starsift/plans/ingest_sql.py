"""DuckDB reference query for the dump profiling job."""

from starsift.plans.shop_sql import parse_records_sql

DUMP_FIELD_PROFILE = f"""
WITH records AS (
    SELECT 'reviews' AS dump, * FROM ({parse_records_sql("review_lines")})
    UNION ALL SELECT 'products', * FROM ({parse_records_sql("product_lines")})
), fields AS (
    SELECT dump, line_no, entry.key AS field, arg_max(entry.type, entry.id) AS type
    FROM records, json_each(record) entry GROUP BY ALL
)
SELECT dump, field,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS n_lines
FROM fields GROUP BY ALL
UNION ALL SELECT dump, '', 'invalid', count(*) FROM records WHERE record IS NULL GROUP BY dump
"""

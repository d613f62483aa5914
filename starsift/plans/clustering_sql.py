"""DuckDB reference queries for the deterministic clustering jobs, using brute-force pairwise distances."""

from starsift.plans.shop_sql import VALID_EMBEDDINGS
from starsift.plans.similarity_sql import standardize_sql
from starsift.plans.tables_sql import PRODUCT_FEATURES

_FEATURE_COLUMNS = [
    "n_reviews",
    "avg_rating",
    "avg_helpful",
    "star_1",
    "star_2",
    "star_3",
    "star_4",
    "star_5",
]
_FIRST_LINE_PER_PRODUCT = (
    "SELECT parent_asin, min(line_no) AS line_no FROM products GROUP BY parent_asin"
)

SCALED_PRODUCT_FEATURES = f"""
SELECT parent_asin, {", ".join(f"{standardize_sql(name)} AS {name}" for name in _FEATURE_COLUMNS)} FROM ({PRODUCT_FEATURES})
"""

PRODUCT_DBSCAN = f"""
WITH RECURSIVE points AS (
    SELECT parent_asin, line_no AS point, [{", ".join(_FEATURE_COLUMNS)}] AS vector
    FROM ({SCALED_PRODUCT_FEATURES}) JOIN ({_FIRST_LINE_PER_PRODUCT}) USING (parent_asin)
), nearby AS MATERIALIZED (
    SELECT a.point, b.point AS other FROM points a JOIN points b ON list_distance(a.vector, b.vector) <= 1.2
), core AS (
    SELECT point FROM nearby GROUP BY point HAVING count(*) >= 10
), links AS MATERIALIZED (
    SELECT * FROM nearby WHERE point IN (FROM core) AND other IN (FROM core)
), reached AS (
    SELECT point, point AS origin FROM links GROUP BY point HAVING min(other) = point
    UNION SELECT other, origin FROM reached JOIN links USING (point)
), numbered AS (
    SELECT point AS other, dense_rank() OVER (ORDER BY min(origin)) - 1 AS cluster FROM reached GROUP BY point
)
SELECT parent_asin, coalesce(min(cluster), -1)::INT AS cluster, count(*) >= 10 AS is_core
FROM points JOIN nearby USING (point) LEFT JOIN numbered USING (other) GROUP BY parent_asin
"""

_CLUSTERED_PRODUCTS = (
    f"SELECT * FROM ({PRODUCT_FEATURES}) JOIN ({PRODUCT_DBSCAN}) USING (parent_asin)"
)

CLUSTER_PROFILES = f"""
SELECT cluster, count(*) AS n_products, avg(n_reviews) AS mean_reviews, avg(avg_rating) AS mean_rating,
    avg(avg_helpful) AS mean_helpful, {", ".join(f"avg({name}) AS mean_{name}" for name in _FEATURE_COLUMNS[3:])}
FROM ({_CLUSTERED_PRODUCTS}) GROUP BY cluster
"""

CLUSTER_EXAMPLES = f"""
SELECT cluster, pick,
    row_number() OVER (PARTITION BY cluster, pick ORDER BY if(pick = 'first', line_no, -n_reviews), parent_asin)::INT
        AS rank,
    parent_asin, title, main_category, n_reviews, avg_rating
FROM ({_CLUSTERED_PRODUCTS}) JOIN ({_FIRST_LINE_PER_PRODUCT}) USING (parent_asin), unnest(['most_reviewed', 'first']) picks(pick)
QUALIFY rank <= 3
"""

NEAREST_CENTROID = f"""
WITH usable AS ({VALID_EMBEDDINGS}), centres AS (
    SELECT label, list(mean ORDER BY axis) AS centre
    FROM (SELECT label, axis, avg(vector[axis]) AS mean FROM usable, range(1, 65) axes(axis) GROUP BY ALL)
    WHERE label IS NOT NULL GROUP BY label
)
SELECT vec_id, centres.label AS cluster, list_distance(vector, centre) AS distance FROM usable LEFT JOIN centres ON true
QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY round(distance ** 2, 9), cluster) = 1
"""

SILHOUETTE_BY_LABEL = f"""
WITH labelled AS (SELECT * FROM ({VALID_EMBEDDINGS}) WHERE label != -1), means AS (
    SELECT a.vec_id, a.label, b.label AS cluster,
        avg(list_distance(a.vector, b.vector)) FILTER (a.vec_id != b.vec_id) AS distance
    FROM labelled a, labelled b GROUP BY a.vec_id, a.label, b.label
), scores AS (
    SELECT label, min(distance) FILTER (cluster = label) AS own, min(distance) FILTER (cluster != label) AS other,
        if(other IS NULL, NULL, coalesce((other - own) / nullif(greatest(own, other), 0), 0)) AS score
    FROM means GROUP BY vec_id, label
)
SELECT label, count(*) AS n_vectors, avg(score) AS silhouette, (SELECT avg(score) FROM scores) AS overall
FROM scores GROUP BY label
"""

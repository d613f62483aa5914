"""DuckDB reference queries for the text jobs."""

from starsift.plans.shop_sql import CLEAN_PRODUCTS

SHORT_TEXT = "title || ' ' || coalesce(array_to_string(description, ' '), '')"
LONG_TEXT = f"{SHORT_TEXT} || ' ' || coalesce(array_to_string(features, ' '), '')"


def tokenise_sql(products: str, text_expr: str) -> str:
    """Build a query for each product's text, tokens and bigrams."""
    return rf"""
    SELECT *, list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS pairs
    FROM (
        SELECT parent_asin, {text_expr} AS product_text,
            list_filter(regexp_extract_all(lower({text_expr}), '[\pL\pN_]{{2,}}'), lambda t: NOT list_contains(stop, t))
                AS tokens
        FROM ({products}), (SELECT coalesce(list(word), []) AS stop FROM stop_words)
    )
    """


def vocabulary_sql(documents: str, terms_expr: str, vocab_size: int) -> str:
    """Build a query for the most frequent terms in the list expression ``terms_expr`` across tokenised documents."""
    return f"""
    SELECT term, row_number() OVER (ORDER BY count(*) DESC, term)::INT AS rank, count(*) AS total_count,
        count(DISTINCT parent_asin) AS n_products,
        ln((1 + (SELECT count(*) FROM ({documents}))) / (1 + count(DISTINCT parent_asin))) + 1 AS idf
    FROM (SELECT parent_asin, unnest({terms_expr}) AS term FROM ({documents})) GROUP BY term QUALIFY rank <= {vocab_size}
    """


def tfidf_sql(documents: str, terms_expr: str, vocabulary: str) -> str:
    """Build a query for the L2-normalised TF-IDF vectors of tokenised documents over a vocabulary."""
    return f"""
    SELECT parent_asin, term, n, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY parent_asin)) AS weight
    FROM (
        SELECT parent_asin, term, count(*) AS n
        FROM (SELECT parent_asin, unnest({terms_expr}) AS term FROM ({documents})) GROUP BY ALL
    ) JOIN ({vocabulary}) USING (term)
    """


PRODUCT_TOKENS = tokenise_sql(CLEAN_PRODUCTS, LONG_TEXT)

PRODUCT_VOCABULARY = vocabulary_sql(PRODUCT_TOKENS, "tokens || pairs", 50_000)

PRODUCT_TFIDF = tfidf_sql(PRODUCT_TOKENS, "tokens || pairs", PRODUCT_VOCABULARY)

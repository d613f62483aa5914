"""Keyword search over the catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starsift.functions.text import as_text
from starsift.operators.joins import skew_join
from starsift.operators.ranking import first_per_group
from starsift.workspace import materialize_and_count

SEARCHED_COLUMNS = ("title", "description")

# Up to this many keywords are matched in a single product scan; larger batches use an n-gram join.
MAX_SCANNED_KEYWORDS = 256
_NGRAM_LENGTH = 3


def keyword_search(
    products: DataFrame,
    keyword: str,
    columns: Sequence[str] = SEARCHED_COLUMNS,
    regex: bool = False,
) -> DataFrame:
    """Return products matching a keyword, ignoring case, with an ``in_<column>`` flag per searched column.

    Array columns are searched element by element. The keyword is matched literally unless
    ``regex`` is set.
    """

    def matches_keyword(text: Column) -> Column:
        return (
            text.rlike(f"(?iu){keyword}")
            if regex
            else F.lower(text).contains(F.lower(F.lit(keyword)))
        )

    def build_match_flag(name: str) -> Column:
        is_array = isinstance(products.schema[name].dataType, ArrayType)
        return F.coalesce(
            (
                F.exists(name, matches_keyword)
                if is_array
                else matches_keyword(F.col(name))
            ),
            F.lit(False),
        )

    return _filter_any_match(
        products.withColumns(
            {f"in_{name}": build_match_flag(name) for name in columns}
        ),
        columns,
    )


def keyword_search_batch(
    products: DataFrame,
    terms: DataFrame,
    columns: Sequence[str] = SEARCHED_COLUMNS,
    max_scanned: int = MAX_SCANNED_KEYWORDS,
) -> DataFrame:
    """Match every literal ``(term_id, keyword)`` against every product, ignoring case.

    Array columns are concatenated before matching. A null keyword matches nothing; '' matches everything.
    """
    texts = products.select(
        "parent_asin", *(F.lower(as_text(name)).alias(name) for name in columns)
    )
    keywords = terms.filter("keyword IS NOT NULL").selectExpr(
        "term_id", "lower(keyword) AS keyword"
    )
    keyword_rows = keywords.take(max_scanned + 1)
    if len(keyword_rows) > max_scanned:
        candidates = _candidates_by_rarest_ngram(texts, keywords, columns)
    else:
        keyword_array = F.lit(sorted({row.keyword for row in keyword_rows})).cast(
            "array<string>"
        )
        matched = F.filter(
            keyword_array,
            lambda kw: F.exists(F.array(*columns), lambda text: text.contains(kw)),
        )
        candidates = texts.withColumn("keyword", F.explode(matched)).join(
            F.broadcast(keywords), "keyword"
        )
    match_flags = [
        F.col(name).contains(F.col("keyword")).alias(f"in_{name}") for name in columns
    ]
    return _filter_any_match(
        candidates.select("term_id", "parent_asin", *match_flags), columns
    )


def _filter_any_match(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(" OR ".join(f"`in_{name}`" for name in columns))


def _extract_ngrams(text: Column | str, length: int) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    )


def _candidates_by_rarest_ngram(
    texts: DataFrame, keywords: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each keyword to the products containing its rarest n-gram; short keywords are used whole."""
    full_text = F.concat_ws(" ", *columns)
    text_ngrams = F.concat(
        F.array(F.lit("")),
        *(_extract_ngrams(full_text, n) for n in range(1, _NGRAM_LENGTH + 1)),
    )
    postings = texts.select("parent_asin", F.explode(text_ngrams).alias("gram"))
    is_short = F.length("keyword") < _NGRAM_LENGTH
    keyword_ngrams = F.when(is_short, F.array("keyword")).otherwise(
        _extract_ngrams("keyword", _NGRAM_LENGTH)
    )
    exploded_keywords = keywords.withColumn("gram", F.explode(keyword_ngrams))
    ngram_counts = skew_join(
        exploded_keywords, postings.groupBy("gram").count(), "gram", "term_id"
    )
    rarest_ngrams, n_keywords = materialize_and_count(
        first_per_group(ngram_counts, ["term_id"], ["count", "gram"])
    )
    # The join key is skewed: every product contains the empty n-gram, and nearly all contain common letters.
    return skew_join(
        postings, rarest_ngrams, "gram", "parent_asin", lookup_rows=n_keywords
    ).join(texts, "parent_asin")

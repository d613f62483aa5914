"""Column expressions for concatenating and tokenizing text fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def as_text(field: Column | str) -> Column:
    """Convert a string or string array to a single string. Null becomes '', and null elements are skipped."""
    return F.concat_ws(" ", field)


def concat_text_fields(fields: Sequence[str]) -> Column:
    """Concatenate text fields, including empty ones, with a single space as the separator."""
    return F.concat_ws(" ", *map(as_text, fields))


def tokens(text: Column | str, stop_words: Sequence[str] = ()) -> Column:
    """Split text into lowercase tokens and remove stop words, preserving order and duplicates."""
    all_tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return (
        F.filter(all_tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else all_tokens
    )


def token_bigrams(token_list: Column | str) -> Column:
    """Return the space-separated bigrams of a token array."""
    n_bigrams = F.greatest(F.size(token_list) - 1, F.lit(0))
    return F.zip_with(
        F.slice(token_list, 1, n_bigrams),
        F.slice(token_list, 2, n_bigrams),
        lambda first, second: F.concat_ws(" ", first, second),
    )

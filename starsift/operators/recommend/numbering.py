"""Encode user ids as integer indices.

The user-based model has dozens of rows per user, each with two long ids that do not compress.
The indices preserve the sort order of the ids, so tie-breaking is unchanged.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from starsift.operators.joins import skew_join
from starsift.operators.recommend.lists import RatingMatrix
from starsift.workspace import materialize


class IndexedUsers(NamedTuple):
    """The ``(user_id, number)`` index mapping in ``numbers``, and ``ratings`` with the index as ``user_id``."""

    numbers: DataFrame
    ratings: RatingMatrix

    @classmethod
    def of(cls, ratings: RatingMatrix) -> IndexedUsers:
        """Assign an index to every user who has a rating."""
        users = ratings.table.select("user_id").distinct().orderBy("user_id")
        user_index = materialize(
            users.selectExpr("user_id", "monotonically_increasing_id() AS number")
        )
        joined = skew_join(
            ratings.table,
            user_index,
            "user_id",
            "parent_asin",
            key_rows=ratings.longest_history,
        )
        return cls(
            user_index,
            replace(ratings, table=materialize(_replace_user_id_with_index(joined))),
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Replace ``user_id`` with its index, dropping unknown users. Assumes only a few rows per user."""
        return _replace_user_id_with_index(df.join(self.numbers, "user_id"))

    def named(self, df: DataFrame) -> DataFrame:
        """Restore the original user ids; the inverse of :meth:`numbered`."""
        return (
            df.withColumnRenamed("user_id", "number")
            .join(self.numbers, "number")
            .select(df.columns)
        )


def _replace_user_id_with_index(df: DataFrame) -> DataFrame:
    return df.selectExpr("number AS user_id", "* EXCEPT (user_id, number)")

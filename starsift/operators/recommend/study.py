"""Offline experiment on a single train/test split, with each model and its recommendations computed once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ordering import DEFAULT_SEED
from starsift.operators.features import build_interaction_matrix
from starsift.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, skew_join
from starsift.operators.neighbours.cooccurrence import (
    COSINE,
    find_cooccurrence_neighbours,
)
from starsift.operators.neighbours.copies import IdFilter
from starsift.operators.neighbours.text import text_neighbours
from starsift.operators.recommend import baselines, metrics, neighbourhood
from starsift.operators.recommend.lists import LIST_LENGTH, RatingMatrix
from starsift.operators.recommend.numbering import IndexedUsers
from starsift.operators.recommend.routing import (
    CONTENT,
    ITEM_KNN,
    POPULARITY,
    RANDOM,
    USER_KNN,
    route,
    pivot_recommendations,
)
from starsift.operators.recommend.split import (
    MIN_WARM_REVIEWS,
    TrainTestSplit,
    add_cold_start_flags_from_counts,
)
from starsift.workspace import (
    run_concurrently,
    materialize,
    materialize_and_count,
    materialize_measured,
    store,
)

NEIGHBOURHOOD = 50
CONTENT_NEIGHBOURS = 100
TUNED_NEIGHBOURHOODS = (20, 50, 100)
NEIGHBOUR_METHODS = (ITEM_KNN, USER_KNN)
ROUTED_METHODS = (POPULARITY, *NEIGHBOUR_METHODS, CONTENT)
SHOWN_USERS = 5


@dataclass(frozen=True)
class ExperimentConfig:
    """The list length ``k``, neighbourhood size, extra sizes to tune over, cold-start threshold and random seed."""

    k: int = LIST_LENGTH
    neighbours: int = NEIGHBOURHOOD
    tuned_neighbours: Sequence[int] = ()
    min_warm_reviews: int = MIN_WARM_REVIEWS
    seed: int = DEFAULT_SEED


class MethodConfig(NamedTuple):
    """A method and its neighbourhood size, which only the two kNN methods use."""

    method: str
    neighbours: int


class Experiment:
    """Run the recommenders on one split. Models are fitted lazily and cached.

    ``text_vectors`` returns the product vectors for the content model. The rating models are
    fitted at the largest configured neighbourhood size, so smaller sizes only require a filter.
    """

    def __init__(
        self,
        split: TrainTestSplit,
        text_vectors: Callable[[], DataFrame],
        settings: ExperimentConfig,
    ) -> None:
        self.spark = split.train.sparkSession
        self.settings = settings
        self._text_vectors = text_vectors
        self._lists: dict[MethodConfig, DataFrame] = {}

        bound_exprs = {
            "longest_history": F.expr("nvl(max(user_reviews), 0)"),
            "n_users": F.expr("count(*)"),
        }
        matrix, (self.test, bounds) = run_concurrently(
            self.spark,
            partial(materialize, build_interaction_matrix(split.train)),
            partial(materialize_measured, split.test, **bound_exprs),
        )
        self.ratings = RatingMatrix(matrix, **bounds)
        self._train = split.train

    @cached_property
    def train(self) -> DataFrame:
        """The materialized training reviews. The rating models and baselines only need the rating matrix."""
        return materialize(self._train)

    @property
    def popularity(self) -> DataFrame:
        """The popularity ``score`` of each product in the training set."""
        return baselines.popularity_from_interactions(self.ratings.table)

    @cached_property
    def cases(self) -> DataFrame:
        """The test rows with their cold-start flags."""
        product_counts = self.ratings.table.groupBy("parent_asin").agg(
            F.expr("sum(n_reviews) AS n_reviews")
        )
        return materialize(
            add_cold_start_flags_from_counts(
                self.test, product_counts, self.settings.min_warm_reviews
            )
        )

    @cached_property
    def item_neighbours(self) -> DataFrame:
        """The stored item-based model."""
        return store(self.fit_neighbours(of="parent_asin", by="user_id"))

    @cached_property
    def peers(self) -> IndexedUsers:
        """The integer user indices used by the user-based model."""
        return IndexedUsers.of(self.ratings)

    @cached_property
    def user_neighbours(self) -> DataFrame:
        """The stored user-based model, keyed by the indices in :attr:`peers`."""
        return store(self._fit_peers())

    @cached_property
    def content_neighbours(self) -> DataFrame:
        """The stored content model."""
        return store(self.similar_products())

    def fit_neighbours(self, of: str, by: str, only: IdFilter = None) -> DataFrame:
        """Find cosine neighbours from summed ratings, with ``of`` as the id column and ``by`` as the feature column."""
        return self._cosine_neighbours(self.ratings, of, by, only)

    def recommend(
        self,
        method: str,
        neighbours: int | None = None,
        users: DataFrame | None = None,
        whole_models: bool = False,
    ) -> DataFrame:
        """Return one method's recommendations, without routing or backfill, for all users or the given distinct ``user_id``.

        For a subset of users, only the required neighbour lists are computed, still searching all products
        and users. With ``whole_models``, they are read from the full stored models instead.
        """
        should_prefilter = whole_models and users is not None
        k = self.settings.k
        whole_models = whole_models or users is None
        if method == USER_KNN:
            links = self._peer_links(users, neighbours, whole_models)
            return self.peers.named(
                neighbourhood.recommend_by_users(self.peers.ratings, links, k)
            )
        user_ratings = self._ratings_of(users)
        if method == POPULARITY:
            return baselines.recommend_popular(self.popularity, user_ratings, k)
        if method == RANDOM:
            products = self.ratings.table.select("parent_asin").distinct()
            return baselines.recommend_random(
                products, user_ratings, k, self.settings.seed
            )
        if method == ITEM_KNN:
            reviewed_ids = user_ratings.table.selectExpr("parent_asin AS id")
            model = (
                self.item_neighbours
                if whole_models
                else self.fit_neighbours("parent_asin", "user_id", reviewed_ids)
            )
            model = (
                _prefilter_neighbour_lists(reviewed_ids, model)
                if should_prefilter
                else model
            )
            return neighbourhood.recommend_by_items(
                user_ratings, self._nearest(model, neighbours), k
            )
        if method == CONTENT:
            recent_products = neighbourhood.get_recent_products(
                self._of_users(self.train, users, "line_no")
            )
            model = (
                self.content_neighbours
                if whole_models
                else self.similar_products(recent_products.select("id"))
            )
            model = (
                _prefilter_neighbour_lists(recent_products, model)
                if should_prefilter
                else model
            )
            return neighbourhood.recommend_by_content(
                recent_products, user_ratings, model, k
            )
        raise ValueError(f"Unknown method {method!r}.")

    def similar_products(
        self, only: IdFilter = None, k: int = CONTENT_NEIGHBOURS
    ) -> DataFrame:
        """Find text neighbours for all products, or for the ids in ``only``."""
        return text_neighbours(self._text_vectors(), k, only)

    def content_answers(
        self, users: DataFrame, products: DataFrame, n_similar: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return content recommendations per distinct ``user_id`` and similar products per ``id``, using one search."""
        recent_products = neighbourhood.get_recent_products(
            self._of_users(self.train, users, "line_no")
        )
        model = store(
            self.similar_products(
                recent_products.select("id").union(products),
                max(n_similar, CONTENT_NEIGHBOURS),
            )
        )
        recent_neighbours = _prefilter_neighbour_lists(
            recent_products, self._nearest(model, CONTENT_NEIGHBOURS)
        )
        product_neighbours = _prefilter_neighbour_lists(products, model)
        recs = neighbourhood.recommend_by_content(
            recent_products, self._ratings_of(users), recent_neighbours, self.settings.k
        )
        return recs, product_neighbours.filter(f"rank <= {n_similar:d}")

    def prepare(self, methods: Iterable[str]) -> None:
        """Concurrently compute the recommendations needed by :meth:`routed` for these methods and by :meth:`tuning`."""
        if self.settings.tuned_neighbours:
            self._fit_rating_models()
        required = {
            MethodConfig(method, self.settings.neighbours) for method in methods
        } | set(self._tuning_trials)
        missing = sorted(required - set(self._lists))
        # Routing replaces every model's output with the popularity list for cold users.
        warm_users = self.test.filter(
            f"user_reviews >= {self.settings.min_warm_reviews:d}"
        )

        def compute_recs(method: str, sizes: list[int]) -> list[DataFrame]:
            if len(sizes) > 1:
                recs_by_size = store(self._lists_by_size(method, sizes, warm_users))
                return [
                    recs_by_size.filter(f"size = {size:d}").drop("size")
                    for size in sizes
                ]
            users = None if method in (POPULARITY, RANDOM) else warm_users
            # Cold users' neighbours are never needed, so use the full user-based model only if it is already cached.
            use_full_model = method != USER_KNN or "user_neighbours" in vars(self)
            return [
                store(
                    self.recommend(
                        method, *sizes, users=users, whole_models=use_full_model
                    )
                )
            ]

        by_method = groupby(missing, lambda trial: trial.method)
        jobs = [
            partial(compute_recs, method, [trial.neighbours for trial in trials])
            for method, trials in by_method
        ]
        _, *results = run_concurrently(self.spark, lambda: self.cases, *jobs)
        self._lists.update(zip(missing, chain.from_iterable(results)))

    def routed(
        self, methods: Sequence[str] = ROUTED_METHODS, users: DataFrame | None = None
    ) -> DataFrame:
        """Return final recommendations per test case and method, optionally for given ``users``. Popularity is required."""
        if users is None:
            self.prepare(methods)
            recs_by_method = {
                method: self._lists[MethodConfig(method, self.settings.neighbours)]
                for method in methods
            }
        else:
            recs_by_method = self._lists_of(users, methods)
        cold_products = baselines.get_cold_products(
            self.train, self.settings.k, self.settings.min_warm_reviews
        )
        cases = self._of_users(self.cases, users, "line_no")
        return route(
            cases,
            recs_by_method,
            [row.parent_asin for row in sorted(cold_products.collect())],
            self.settings.k,
        )

    def tuning(self) -> DataFrame:
        """Compute the mean metrics of both kNN methods for each tuned neighbourhood size ``knn_k``."""
        self.prepare([POPULARITY])
        recs_by_method = {
            f"{trial.method}:{trial.neighbours}": self._lists[trial]
            for trial in self._tuning_trials
        }
        recs_by_method[POPULARITY] = self._lists[
            MethodConfig(POPULARITY, self.settings.neighbours)
        ]
        routed = route(self.cases, recs_by_method, k=self.settings.k).filter(
            F.col("method") != POPULARITY
        )
        return metrics.aggregate_metrics(
            metrics.compute_ranking_metrics(routed), "method"
        ).selectExpr(
            "int(split_part(method, ':', 2)) AS knn_k",
            "split_part(method, ':', 1) AS method",
            "n",
            "hit10",
            "ndcg10",
        )

    def predictions(self, method: str) -> DataFrame:
        """Predict ratings with a kNN method for each test case whose product appears in the training set."""
        known_item_cases = self.cases.filter("item_reviews > 0")
        if method == ITEM_KNN:
            return neighbourhood.predict_by_items(
                known_item_cases, self.ratings, self._nearest(self.item_neighbours)
            )
        if method == USER_KNN:
            cases = self.peers.numbered(known_item_cases)
            links = self._nearest(self.user_neighbours)
            return self.peers.named(
                neighbourhood.predict_by_users(cases, self.peers.ratings, links)
            )
        raise ValueError(f"The method {method!r} does not predict ratings.")

    def rating_errors(self) -> DataFrame:
        """Compute RMSE and MAE for both rating predictors."""
        self._fit_rating_models()
        return metrics.compute_rating_errors(
            {method: self.predictions(method) for method in NEIGHBOUR_METHODS}
        )

    def split_sizes(self) -> DataFrame:
        """Return one row with the counts of train rows, test rows, train users and train products."""
        return self.train.selectExpr(
            "count(*) AS train_rows",
            f"{self.ratings.n_users}L AS test_rows",
            "count(DISTINCT user_id) AS train_users",
            "count(DISTINCT parent_asin) AS train_products",
        )

    def most_active_users(self, n_users: int = SHOWN_USERS) -> DataFrame:
        """Compare all five methods' unrouted recommendations by rank for the users with the most training reviews."""
        review_counts = self.test.selectExpr("user_id", "user_reviews AS n_reviews")
        top_users = materialize(
            review_counts.orderBy(F.desc("n_reviews"), "user_id").limit(n_users)
        )
        methods = (POPULARITY, RANDOM, ITEM_KNN, USER_KNN, CONTENT)
        per_user = pivot_recommendations(top_users, self._lists_of(top_users, methods))
        per_rank = per_user.selectExpr(
            "*", f"explode(sequence(1, {self.settings.k:d})) AS rank"
        )
        product_exprs = (f"get({method}, rank - 1) AS {method}" for method in methods)
        return per_rank.selectExpr(
            "user_id", "rank", "n_reviews", *product_exprs
        ).withColumnRenamed(RANDOM, "random_pick")

    @property
    def _tuning_trials(self) -> list[MethodConfig]:
        return [
            MethodConfig(method, size)
            for size in self.settings.tuned_neighbours
            for method in NEIGHBOUR_METHODS
        ]

    def _lists_by_size(
        self, method: str, sizes: Sequence[int], users: DataFrame
    ) -> DataFrame:
        """Return a kNN method's unrouted recommendations for the given users at each neighbourhood ``size``."""
        k, max_size = self.settings.k, max(sizes)
        if method == ITEM_KNN:
            user_ratings = self._ratings_of(users)
            return neighbourhood.item_lists_by_size(
                user_ratings, self._nearest(self.item_neighbours, max_size), sizes, k
            )
        links = self._peer_links(users, max_size, whole_model=True)
        return self.peers.named(
            neighbourhood.user_lists_by_size(self.peers.ratings, links, sizes, k)
        )

    def _peer_links(
        self, users: DataFrame | None, neighbours: int | None, whole_model: bool
    ) -> DataFrame:
        """Return the stored neighbours of all users or the given subset, keyed by user index."""
        if users is None:
            return self._nearest(self.user_neighbours, neighbours)
        query_ids = self.peers.numbered(users).selectExpr("user_id AS id")
        if whole_model:
            query_ids = broadcast_if_small(*materialize_and_count(query_ids))
            return self._nearest(self.user_neighbours, neighbours).join(
                query_ids, "id", "left_semi"
            )
        return store(self._nearest(self._fit_peers(query_ids), neighbours))

    def _fit_peers(self, only: IdFilter = None) -> DataFrame:
        return self._cosine_neighbours(
            self.peers.ratings, "user_id", "parent_asin", only, numbered=True
        )

    def _cosine_neighbours(
        self,
        ratings: RatingMatrix,
        of: str,
        by: str,
        only: IdFilter,
        numbered: bool = False,
    ) -> DataFrame:
        entries = ratings.table.selectExpr(
            f"{of} AS id", f"{by} AS feature", "rating_sum AS value"
        )
        max_size = max([self.settings.neighbours, *self.settings.tuned_neighbours])
        return find_cooccurrence_neighbours(
            entries, max_size, COSINE, only, numbered
        ).drop("dot")

    def _lists_of(
        self, users: DataFrame, methods: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Return unrouted recommendations for ``users``, using the full models only if :meth:`prepare` has already run."""

        def compute_recs(method: str) -> DataFrame:
            return materialize(
                self.recommend(method, users=users, whole_models=bool(self._lists))
            )

        return dict(
            zip(
                methods,
                run_concurrently(
                    self.spark, *(partial(compute_recs, method) for method in methods)
                ),
            )
        )

    def _fit_rating_models(self) -> None:
        run_concurrently(
            self.spark, lambda: self.item_neighbours, lambda: self.user_neighbours
        )

    def _nearest(self, model: DataFrame, neighbours: int | None = None) -> DataFrame:
        return model.filter(f"rank <= {neighbours or self.settings.neighbours:d}")

    def _ratings_of(self, users: DataFrame | None) -> RatingMatrix:
        """Return the ratings of all users or the given subset, stored for reuse if filtering requires a shuffle."""
        user_ratings = self._of_users(self.ratings.table, users, "parent_asin")
        is_shuffled = users is not None and self.ratings.n_users > MAX_BROADCAST_ROWS
        return replace(
            self.ratings, table=store(user_ratings) if is_shuffled else user_ratings
        )

    def _of_users(
        self, rows: DataFrame, users: DataFrame | None, spread_by: str
    ) -> DataFrame:
        if users is None:
            return rows
        user_ids = users.select("user_id")
        return skew_join(
            rows,
            user_ids,
            "user_id",
            spread_by,
            "left_semi",
            lookup_rows=self.ratings.n_users,
        )


def _prefilter_neighbour_lists(wanted: DataFrame, model: DataFrame) -> DataFrame:
    """Filter ``model`` to the ids in ``wanted`` if they are few enough to broadcast; otherwise return it unfiltered."""
    ids, n_ids = materialize_and_count(wanted.select("id").distinct())
    return (
        model.join(F.broadcast(ids), "id", "left_semi")
        if n_ids <= MAX_BROADCAST_ROWS
        else model
    )

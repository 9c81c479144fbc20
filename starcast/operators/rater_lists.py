"""Find the common raters of all links that meet minimum support, without a shuffle row for each.

Links are partitioned by the endpoint with fewer raters. Each rating is shuffled once by business,
with an array of the same user's ratings of more popular businesses, and then exploded into one row
per link. A user ID is therefore shuffled once per rating and a neighbour ID once per link, and the
most rated business receives no rows. Very long histories are excluded from this step and looked up
separately, as in ``co_ratings``.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR_KEY, NEIGHBOUR, USER
from starcast.operators.co_ratings import (
    ENDPOINT_COLUMNS,
    MIN_SUPPORT,
    CoRatings,
    estimate_co_rating_partitions,
    swap_columns_when,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import running_totals, windowed_running_totals
from starcast.operators.skew import with_later_members
from starcast.sources.scratch import materialize, materialize_all

_FIRST, _SECOND = ENDPOINT_COLUMNS


class RaterLists(CoRatings):
    """Common raters for each pair of businesses that shares at least ``min_support`` raters."""

    def __init__(self, matrix: RatingMatrix, min_support: int = MIN_SUPPORT):
        super().__init__(matrix, min_support)
        eligible_businesses = matrix.businesses.filter(F.col("n_raters") >= min_support)
        self._ends = endpoints = self._numbered(
            eligible_businesses, ["n_raters", BUSINESS]
        )
        self._by_first, self._by_second = self._by_ends(endpoints)
        self._n_tasks = estimate_co_rating_partitions(matrix)

        # Only links between two hot businesses can have too many raters for a single task.
        n_hot_businesses, first_hot_index = (
            endpoints.filter("n_slices > 1").agg(F.count("*"), F.min("number")).first()
        )
        self._is_hot = (
            F.col(_FIRST) >= first_hot_index if n_hot_businesses > 1 else None
        )

        ratings = self._unheld(
            endpoints.select(BUSINESS, "number", "held_users", "n_held", "n_long")
        )
        self._lists = with_later_members(
            ratings, USER, "number", "n_businesses", self._n_tasks
        )

    def totals_so_far(self, terms: Mapping[str, Column]) -> DataFrame:
        """Return one row per link and common rater, with each term's running total in user order.

        Terms can reference the scores ``x`` and ``y``, and the link's ``support, sum_x, sum_y``.
        """
        aggregates = {
            NEIGHBOUR: F.max(NEIGHBOUR),
            "support": F.count(USER),
            "sum_x": F.sum("x"),
            "sum_y": F.sum("y"),
        }
        link_window = Window.partitionBy(ENDPOINT_COLUMNS).orderBy(USER)
        link_window = link_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_columns = {
            name: agg.over(link_window) for name, agg in aggregates.items()
        }
        id_lookup = self._ends.select(F.col("number").alias(_FIRST), BUSINESS)

        lists, *hot_lists = self._gathered(self._messages())
        raters = _explode_lists(
            lists.join(id_lookup.repartition(self._n_tasks, _FIRST), _FIRST)
        )
        parts = [
            windowed_running_totals(
                self._supported(raters.withColumns(window_columns)),
                ENDPOINT_COLUMNS,
                [USER],
                terms,
            )
        ]
        for lists in hot_lists:
            raters = materialize(_explode_lists(lists), "hot-raters")
            links = raters.groupBy(ENDPOINT_COLUMNS).agg(
                *(agg.alias(name) for name, agg in aggregates.items())
            )
            by_link = self._by_first + self._by_second
            raters = by_link.join(
                raters.drop(NEIGHBOUR), links.join(id_lookup, _FIRST), "inner"
            )
            parts.append(
                running_totals(self._supported(raters), ENDPOINT_COLUMNS, [USER], terms)
            )
        return reduce(DataFrame.unionByName, parts).drop(*ENDPOINT_COLUMNS)

    def _gathered(self, lists: DataFrame) -> list[DataFrame]:
        """Return the non-hot lists partitioned by first endpoint, then the hot lists, if any."""
        if self._is_hot is None:
            return [lists.repartition(self._n_tasks, _FIRST)]
        regular_lists = lists.filter(~self._is_hot)
        hot_lists = lists.filter(self._is_hot)
        return [regular_lists.repartition(self._n_tasks, _FIRST), hot_lists]

    def _candidates(self) -> DataFrame:
        """Return indexed links that could reach minimum support with ``n_held`` excluded raters."""
        count_array_type = (
            "array<tinyint>" if self._min_support < 2**7 else "array<bigint>"
        )
        lists = self._lists.select(
            F.col("number").alias(_FIRST),
            "n_held",
            "n_long",
            F.col("later.number").alias(_SECOND),
            F.col("later.n_held").cast(count_array_type).alias("other_held"),
            F.col("later.n_long").cast(count_array_type).alias("other_long"),
        )
        n_held = F.least(F.greatest("n_held", "other_held"), "n_long", "other_long")
        counts = F.count("*").alias("n_matched"), F.max(n_held).alias("n_held")
        parts = (
            _explode_lists(part).groupBy(ENDPOINT_COLUMNS).agg(*counts)
            for part in self._gathered(lists)
        )
        can_reach_support = F.col("n_matched") + F.col("n_held") >= self._min_support
        return (
            reduce(DataFrame.union, parts).filter(can_reach_support).drop("n_matched")
        )

    def _messages(self) -> DataFrame:
        """Build the rows to shuffle by first endpoint: co-rating lists and candidate neighbour IDs.

        Rows that carry a neighbour ID have no user or scores.
        """
        id_lookup = self._ends.select(F.col("number").alias(_SECOND), BUSINESS)
        long_histories = self._matrix.by_business.join(
            self._long_histories, id_lookup, "inner"
        )
        long_histories = long_histories.drop(BUSINESS).withColumnRenamed(
            _SECOND, BUSINESS
        )
        links, long_histories = materialize_all(
            links=self._candidates(), histories=long_histories
        )

        incomplete_links = (
            links.filter("n_held > 0").select(ENDPOINT_COLUMNS).toDF(*NEIGHBOUR_KEY)
        )
        looked_up = self._looked_up(
            incomplete_links, long_histories, self._by_first.renamed(BUSINESS)
        )
        looked_up = looked_up.select(
            BUSINESS, F.array(NEIGHBOUR), USER, "x", F.array("y")
        )
        matched = self._lists.select(
            "number", "later.number", USER, "score", "later.score"
        )
        neighbour_ids = self._by_second.join(
            links.select(ENDPOINT_COLUMNS), id_lookup.toDF(_SECOND, NEIGHBOUR), "inner"
        )
        neighbour_ids = neighbour_ids.withColumns(
            {_SECOND: F.array(_SECOND), "y": F.array()}
        )
        co_ratings = matched.toDF(*ENDPOINT_COLUMNS, USER, "x", "y").union(looked_up)
        return co_ratings.unionByName(neighbour_ids, allowMissingColumns=True)

    def _supported(self, raters: DataFrame) -> DataFrame:
        """Keep the raters of links that meet minimum support, with the smaller business ID first."""
        raters = raters.filter(
            F.isnotnull(USER) & (F.col("support") >= self._min_support)
        )
        is_reversed = F.col(BUSINESS) > F.col(NEIGHBOUR)
        return raters.withColumns(
            swap_columns_when(
                is_reversed, NEIGHBOUR_KEY, ("x", "y"), ("sum_x", "sum_y")
            )
        )


def _explode_lists(lists: DataFrame) -> DataFrame:
    """Zip all array columns and explode them into one row per position."""
    array_columns = [name for name, dtype in lists.dtypes if dtype.startswith("array")]
    return lists.select(
        *lists.drop(*array_columns).columns, F.inline(F.arrays_zip(*array_columns))
    )

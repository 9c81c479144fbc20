"""Find the exact common raters of business pairs without self-joining very large user histories.

Self-joining a user's ratings is quadratic in the length of their history, and a single crawler or
shared account may have rated every business. Each business therefore *defers* the ratings of its
few raters with the longest histories (flagged ``held_back``). Only the remaining ratings enter the
tiled self-join; deferred ratings are looked up afterwards, and only for candidate links.

The result is exact. All businesses rank their raters in the same order, so if neither endpoint
defers more than d ratings, a link loses at most its d top-ranked common raters. A link with t
common raters still has at least t - d of them in the self-join output. This is the prefix filter
used in set similarity joins (Chaudhuri, Ganti and Kaushik, 2006).

Businesses that cannot be an endpoint of a requested link, such as those with too few raters, are
filtered out before the join. The rest are joined using numeric surrogate keys, because the join
produces far more rows than there are resulting links.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR_KEY, NEIGHBOUR, PAIR_KEY, USER
from starcast.functions.pearson import SUM_COLUMNS, co_rating_sums
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import running_totals, windowed_running_totals, top_k
from starcast.operators.skew import (
    JoinKey,
    is_broadcastable,
    prefilter_lookup_table,
    tiled_self_join,
)
from starcast.settings import hot_key_min_rows, shuffle_partitions, tile_size
from starcast.sources.scratch import materialize, materialize_all

MIN_SUPPORT = 10

# A user history is "long" if it exceeds one tile, and "very large" if it exceeds this many tiles.
LARGE_GROUP_TILES = 8

# Aggregating this many self-join rows takes at most a few hundred megabytes.
_MATCHES_PER_TASK = 2_000_000

# Surrogate keys of a link's two endpoints, with the smaller key first.
ENDPOINT_COLUMNS = ["first_end", "second_end"]

_ENDPOINT_TOTALS = ["own", "other"]


class CoRatings:
    """Finds the common raters of links, where ``business_id <= neighbour_id``, including self-loops.

    Args:
        matrix: The rating matrix.
        min_support: Minimum number of common raters for ``supported_sums`` to return a link.
        business_filter: Distinct ``business_id`` values. If given, only links with at least one
            endpoint among them are considered.
    """

    def __init__(
        self,
        matrix: RatingMatrix,
        min_support: int = MIN_SUPPORT,
        business_filter: DataFrame | None = None,
    ):
        self._matrix = matrix
        self._min_support = min_support
        self._touching = business_filter
        self._ratings = matrix.latest
        if business_filter is not None and not is_broadcastable(matrix.latest):
            raters = matrix.by_business.join(
                matrix.latest, business_filter, "left_semi"
            )
            raters = materialize(raters.select(USER).distinct(), "raters")
            self._ratings = prefilter_lookup_table(matrix.latest, raters, USER)
        heavy_users = matrix.users.filter(
            F.col("n_businesses") > tile_size(matrix.latest.sparkSession)
        )
        self._busy_users = materialize(
            heavy_users.select(USER, "n_businesses"), "busy-users"
        )
        self._long_histories = self._find_long_histories()

    def supported_sums(self, with_totals: bool = False) -> DataFrame:
        """Return the ``SUM_COLUMNS`` of every link with at least ``min_support`` common raters.

        ``with_totals`` adds each endpoint's ``n_raters`` and ``score_total`` as the ``own`` and
        ``other`` structs.
        """
        eligible_businesses = self._matrix.businesses.filter(
            F.col("n_raters") >= self._min_support
        )
        endpoints = self._numbered(eligible_businesses)
        # Most links match only once, so map-side aggregation would just widen the shuffled rows.
        matches = self._matched(endpoints).repartition(
            estimate_co_rating_partitions(self._matrix), *ENDPOINT_COLUMNS, "slice"
        )
        partial_sums = matches.groupBy(*ENDPOINT_COLUMNS, "slice").agg(
            *_co_rating_aggregates(), F.max("n_held").alias("n_held")
        )
        can_meet_support = F.col("support") + F.col("n_held") >= self._min_support
        is_unsalted = F.col("slice").isNull()
        partial_sums = materialize(
            partial_sums.filter(can_meet_support | ~is_unsalted), "matched-links"
        )
        merged_sums = (
            partial_sums.filter(~is_unsalted)
            .groupBy(*ENDPOINT_COLUMNS, "n_held")
            .agg(*_totals())
        )
        candidate_sums = (
            partial_sums.filter(is_unsalted)
            .drop("slice")
            .unionByName(merged_sums.filter(can_meet_support))
        )
        link_columns = (
            [*NEIGHBOUR_KEY, *_ENDPOINT_TOTALS] if with_totals else NEIGHBOUR_KEY
        )
        candidates = self._named(candidate_sums, endpoints).select(
            *link_columns, *SUM_COLUMNS
        )
        if self._min_support == 1:
            return candidates
        candidates = materialize(candidates, "candidate-links")
        deferred_sums = (
            self._looked_up(candidates)
            .groupBy(NEIGHBOUR_KEY)
            .agg(*_co_rating_aggregates())
        )
        combined_sums = candidates.unionByName(deferred_sums, allowMissingColumns=True)
        passthrough_aggs = (
            F.max(name).alias(name)
            for name in link_columns
            if name not in NEIGHBOUR_KEY
        )
        total_sums = combined_sums.groupBy(NEIGHBOUR_KEY).agg(
            *passthrough_aggs, *_totals()
        )
        return total_sums.filter(F.col("support") >= self._min_support)

    def raters_of(self, links: DataFrame) -> DataFrame:
        """Expand distinct links to one row per common rater, adding ``user_id, x, y``."""
        return reduce(DataFrame.union, self._raters(links)).drop(*ENDPOINT_COLUMNS)

    def running_totals(
        self, links: DataFrame, terms: Mapping[str, Column]
    ) -> DataFrame:
        """Return the ``raters_of`` rows with each term's cumulative sum per link, ordered by user."""
        regular_raters, *hot_rater_dfs = self._raters(links)
        results = [
            windowed_running_totals(regular_raters, ENDPOINT_COLUMNS, [USER], terms)
        ]
        results += [
            running_totals(raters, ENDPOINT_COLUMNS, [USER], terms)
            for raters in hot_rater_dfs
        ]
        return reduce(DataFrame.unionByName, results).drop(*ENDPOINT_COLUMNS)

    def _raters(self, links: DataFrame) -> list[DataFrame]:
        """Return the raters of regular links, co-located by endpoint keys, then of any hot links."""
        matrix = self._matrix
        endpoints = self._numbered(
            matrix.businesses.join(distinct_endpoints(links), BUSINESS, "left_semi")
        )
        key_lookup = endpoints.select(BUSINESS, F.struct("number", "n_slices"))
        keyed_links = matrix.by_business.join(
            links, key_lookup.toDF(BUSINESS, "_own"), "inner"
        )
        keyed_links = matrix.by_neighbour.join(
            keyed_links, key_lookup.toDF(NEIGHBOUR, "_other"), "inner"
        )
        business_key = F.col("_own.number")
        neighbour_key = F.col("_other.number")
        keyed_links = keyed_links.select(
            *links.columns,
            *(
                func(business_key, neighbour_key).alias(name)
                for func, name in zip((F.least, F.greatest), ENDPOINT_COLUMNS)
            ),
            (business_key > neighbour_key).alias("_is_backward"),
            (F.least("_own.n_slices", "_other.n_slices") > 1).alias("_is_hot"),
        )
        keyed_links = materialize(keyed_links, "numbered-links")
        swapped_scores = swap_columns_when(F.col("_is_backward"), ("x", "y"))
        rating_columns = [USER, "x", "y"]

        def join_raters(
            matches: DataFrame, target_links: DataFrame, key: JoinKey
        ) -> DataFrame:
            link_key = matrix.by_business + matrix.by_neighbour
            deferred = link_key.join(
                self._looked_up(target_links), target_links, "inner"
            ).withColumns(swapped_scores)
            co_ratings = matches.select(*ENDPOINT_COLUMNS, *rating_columns).union(
                deferred.select(*ENDPOINT_COLUMNS, *rating_columns)
            )
            co_ratings = key.join(co_ratings, target_links, "inner").withColumns(
                swapped_scores
            )
            return co_ratings.select(
                *NEIGHBOUR_KEY,
                *rating_columns,
                *links.drop(*NEIGHBOUR_KEY).columns,
                *ENDPOINT_COLUMNS,
            )

        first_key, second_key = self._by_ends(endpoints)
        key = first_key + second_key
        hot_links = keyed_links.filter("_is_hot")
        unsalted_matches = self._matched(endpoints).filter(F.isnull("slice"))
        results = [
            join_raters(
                unsalted_matches,
                keyed_links.filter("NOT _is_hot"),
                replace(key, salts=1),
            )
        ]
        if not hot_links.isEmpty():
            hot_links, hot_endpoints = materialize_all(
                links=hot_links, hubs=endpoints.filter("n_slices > 1")
            )
            results.append(
                materialize(
                    join_raters(self._matched(hot_endpoints), hot_links, key),
                    "hot-raters",
                )
            )
        return results

    def _find_long_histories(self) -> DataFrame:
        """Return the ratings of users whose history exceeds one tile, with a ``held_back`` flag.

        Each business defers up to ``min_support // 2`` ratings from long histories, so a link is
        looked up only once it has as many matches as the lookups cost. Very large histories justify
        deferring up to ``min_support - 1`` ratings.
        """
        matrix = self._matrix
        history_length = F.col("n_businesses")
        rows_per_tile = tile_size(matrix.latest.sparkSession)
        ratings = matrix.by_user.join(self._ratings, self._busy_users, "inner")
        top_raters = top_k(
            ratings,
            [BUSINESS],
            [history_length.desc(), USER],
            self._min_support - 1,
            "place",
        )
        is_deferred = (F.col("place") <= self._min_support // 2) | (
            history_length > LARGE_GROUP_TILES * rows_per_tile
        )
        flagged_ratings = ratings.join(
            top_raters.filter(is_deferred).select(*PAIR_KEY, "place"), PAIR_KEY, "left"
        ).select(
            *PAIR_KEY,
            "score",
            history_length,
            F.col("place").isNotNull().alias("held_back"),
        )
        return materialize(flagged_ratings, "long-histories")

    def _numbered(
        self, businesses: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add a surrogate key (``number``) and self-join metadata to a subset of the businesses.

        Keys increase in the order of the ``order_by`` columns, if given.
        """
        deferred_stats = self._long_histories.groupBy(BUSINESS).agg(
            F.collect_list(F.when(F.col("held_back"), F.col(USER))).alias("held_users"),
            F.count_if("held_back").alias("n_held"),
            F.least(F.count("*"), F.lit(self._min_support)).alias("n_long"),
        )
        n_salts = F.ceil(
            F.col("n_raters") / max(1, hot_key_min_rows(businesses.sparkSession))
        )
        endpoints = businesses.select(
            BUSINESS, "n_raters", "score_total", n_salts.alias("n_slices")
        )
        endpoints = endpoints.dropna(subset=BUSINESS).join(
            deferred_stats, BUSINESS, "left"
        )
        endpoints = endpoints.fillna(0, ["n_held", "n_long"])
        if self._touching is not None:
            filter_flags = self._touching.select(BUSINESS, F.lit(True).alias("touched"))
            endpoints = endpoints.join(filter_flags, BUSINESS, "left").fillna(False)
        endpoints = endpoints.orderBy(*order_by) if order_by else endpoints
        return materialize(
            endpoints.withColumn("number", F.monotonically_increasing_id()), "ends"
        )

    def _by_ends(self, ends: DataFrame) -> list[JoinKey]:
        surrogate_key = self._matrix.key_of(ends, "number", "n_raters")
        return [surrogate_key.renamed(column) for column in ENDPOINT_COLUMNS]

    def _named(self, sums: DataFrame, ends: DataFrame) -> DataFrame:
        """Replace the surrogate keys in per-link sums with the endpoints' business ids."""
        id_lookup = ends.select("number", BUSINESS, F.struct("n_raters", "score_total"))
        for key, endpoint_col, id_col, totals_col in zip(
            self._by_ends(ends), ENDPOINT_COLUMNS, NEIGHBOUR_KEY, _ENDPOINT_TOTALS
        ):
            sums = key.join(
                sums, id_lookup.toDF(endpoint_col, id_col, totals_col), "inner"
            ).drop(endpoint_col)
        is_backward = F.col(BUSINESS) > F.col(NEIGHBOUR)
        column_pairs = (
            NEIGHBOUR_KEY,
            _ENDPOINT_TOTALS,
            ("sum_x", "sum_y"),
            ("sum_xx", "sum_yy"),
        )
        return sums.withColumns(swap_columns_when(is_backward, *column_pairs))

    def _matched(self, ends: DataFrame) -> DataFrame:
        """Return the co-ratings among the given endpoints in which neither rating is deferred.

        ``n_held`` is an upper bound on the link's common raters omitted by deferral; each of them
        must have a long history and appear at both endpoints. Potentially hot links are salted
        with ``slice``.
        """
        filter_column = None if self._touching is None else "touched"
        ratings = self._unheld(ends.drop("n_raters", "score_total"))
        n_salts = F.least("a.n_slices", "b.n_slices")
        return tiled_self_join(
            ratings, USER, "number", F.col("n_businesses"), filter_column
        ).select(
            *(
                F.col(f"{side}.number").alias(column)
                for side, column in zip("ab", ENDPOINT_COLUMNS)
            ),
            USER,
            F.col("a.score").alias("x"),
            F.col("b.score").alias("y"),
            F.least(F.greatest("a.n_held", "b.n_held"), "a.n_long", "b.n_long").alias(
                "n_held"
            ),
            F.when(n_salts > 1, F.pmod(F.xxhash64(USER), n_salts)).alias("slice"),
        )

    def _unheld(self, ends: DataFrame) -> DataFrame:
        """Return the endpoints' non-deferred ratings, with endpoint columns replacing business ids.

        ``n_businesses`` is the history length for users with a long history, and null otherwise.
        """
        ratings = self._matrix.by_business.join(self._ratings, ends, "inner")
        ratings = ratings.filter(
            ~F.array_contains("held_users", F.col(USER)).eqNullSafe(True)
        )
        return self._matrix.by_user.join(
            ratings.drop(BUSINESS, "held_users"), self._busy_users
        )

    def _looked_up(
        self,
        links: DataFrame,
        histories: DataFrame | None = None,
        key: JoinKey | None = None,
    ) -> DataFrame:
        """Return the co-ratings of the given links in which at least one rating is deferred.

        If the links use surrogate keys, pass long ``histories`` and a business join ``key`` that
        use them too.
        """
        histories = self._long_histories if histories is None else histories
        key = key or self._matrix.by_business
        deferred_ratings = histories.filter("held_back").select(
            *PAIR_KEY, F.col("score").alias("own")
        )
        neighbour_ratings = histories.select(
            USER,
            F.col(BUSINESS).alias(NEIGHBOUR),
            F.col("score").alias("other"),
            "held_back",
        )
        probes = key.join(
            symmetrize_links(links.select(NEIGHBOUR_KEY)), deferred_ratings, "inner"
        )
        co_ratings = (self._matrix.by_user + key.renamed(NEIGHBOUR)).join(
            probes, neighbour_ratings, "inner"
        )
        # A co-rating deferred at both endpoints matches in both directions, so deduplicate it.
        is_forward = F.col(BUSINESS) <= F.col(NEIGHBOUR)
        return co_ratings.filter(is_forward | ~F.col("held_back")).select(
            F.least(*NEIGHBOUR_KEY).alias(BUSINESS),
            F.greatest(*NEIGHBOUR_KEY).alias(NEIGHBOUR),
            USER,
            F.when(is_forward, F.col("own")).otherwise(F.col("other")).alias("x"),
            F.when(is_forward, F.col("other")).otherwise(F.col("own")).alias("y"),
        )


def estimate_co_rating_partitions(matrix: RatingMatrix) -> int:
    """Estimate how many partitions are needed to aggregate the co-ratings without spilling.

    The session's shuffle partitions are sized for the ratings, which co-ratings far outnumber.
    """
    spark = matrix.users.sparkSession
    history_length = F.col("n_businesses")
    n_matches = (
        history_length
        * F.least(history_length, F.lit(LARGE_GROUP_TILES * tile_size(spark)))
        / 2
    )
    n_partitions = matrix.users.agg(
        F.ceil(F.sum(n_matches) / _MATCHES_PER_TASK)
    ).first()[0]
    return max(shuffle_partitions(spark), n_partitions or 0)


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions, emitting self-loops only once."""
    forward = F.struct(BUSINESS, NEIGHBOUR)
    backward = F.struct(
        F.col(NEIGHBOUR).alias(BUSINESS), F.col(BUSINESS).alias(NEIGHBOUR)
    )
    is_self_loop = F.col(BUSINESS) == F.col(NEIGHBOUR)
    directions = F.when(is_self_loop, F.array(forward)).otherwise(
        F.array(forward, backward)
    )
    return links.select(
        F.inline(directions),
        *(name for name in links.columns if name not in NEIGHBOUR_KEY),
    )


def canonicalize_links(links: DataFrame) -> DataFrame:
    """Put the smaller id first in each directed link and deduplicate."""
    endpoints = F.least(*NEIGHBOUR_KEY).alias(BUSINESS), F.greatest(
        *NEIGHBOUR_KEY
    ).alias(NEIGHBOUR)
    return links.select(*endpoints).distinct()


def distinct_endpoints(links: DataFrame) -> DataFrame:
    """Return the distinct businesses that appear as either endpoint of a link."""
    return links.select(F.explode(F.array(*NEIGHBOUR_KEY)).alias(BUSINESS)).distinct()


def _co_rating_aggregates() -> list[Column]:
    return co_rating_sums(F.col("x"), F.col("y"))


def _totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in SUM_COLUMNS]


def swap_columns_when(
    condition: Column, *column_pairs: Sequence[str]
) -> dict[str, Column]:
    """Return expressions that swap the values of each column pair where the condition is true."""
    return {
        target: F.when(condition, F.col(source)).otherwise(F.col(target))
        for pair in column_pairs
        for target, source in (pair, pair[::-1])
    }

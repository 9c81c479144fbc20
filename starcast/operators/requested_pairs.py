"""Deduplicate requests into user-business pairs and join them to the data needed for scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR, PAIR_KEY, USER
from starcast.concurrency import run_concurrently
from starcast.operators.co_ratings import canonicalize_links
from starcast.operators.link_sums import compute_link_sums
from starcast.operators.matrix import RatingMatrix
from starcast.operators.numbering import IdIndexer
from starcast.operators.skew import (
    ManyToManyKey,
    plan_join_keys,
    plan_many_to_many_join,
    prefilter_lookup_table,
)
from starcast.sources.scratch import materialize


class RequestedPairs:
    """A batch of requests against one rating matrix, deduplicated so each pair is computed once.

    Attributes:
        pairs: The distinct pairs with the user's ``n_businesses``, ``user_mean`` and the
            ``business_mean``, each null for an ID without ratings.
    """

    def __init__(self, requests: DataFrame, matrix: RatingMatrix):
        self.matrix = matrix
        self._requests = requests
        self._by_user, self._by_business, self._by_pair = plan_join_keys(
            requests, USER, BUSINESS, PAIR_KEY
        )
        users = prefilter_lookup_table(
            matrix.users.select(USER, "n_businesses", "user_mean"), requests, USER
        )
        businesses = matrix.businesses.select(BUSINESS, "business_mean")
        pairs = self._by_user.join(requests.select(PAIR_KEY).distinct(), users)
        pairs = self._by_business.join(
            pairs, prefilter_lookup_table(businesses, requests, BUSINESS)
        )
        self.pairs = materialize(pairs, "requested-pairs")

    def answer(self, pair_results: DataFrame) -> DataFrame:
        """Join per-pair results back to the requests, preserving all request columns."""
        result_columns = [name for name in pair_results.columns if name not in PAIR_KEY]
        joined = self._by_pair.join(self._requests, pair_results)
        return joined.select(*self._requests.columns, *result_columns)

    def with_link_counts(self, links: DataFrame) -> DataFrame:
        """Return the pairs whose business has outgoing links, with the link count ``n_links``."""
        links = prefilter_lookup_table(links, self.pairs, BUSINESS)
        counts = links.groupBy(BUSINESS).agg(F.count("*").alias("n_links"))
        return materialize(
            self._by_business.join(self.pairs, counts, "inner"), "linked-pairs"
        )

    def with_links(self, history_rows: DataFrame, links: DataFrame) -> DataFrame:
        """Join the rows of ``with_history`` to the directed link from business to neighbour."""
        links = prefilter_lookup_table(links, self.pairs, BUSINESS)
        return (self._by_business + self.matrix.by_neighbour).join(
            history_rows, links, "inner"
        )

    def businesses(self) -> DataFrame | None:
        """Return the distinct businesses requested by known users, or None if at least half are.

        Restricting a self-join to these businesses shuffles each side separately, which only pays
        off if it eliminates many matches.
        """
        requested = self.pairs.dropna().select(BUSINESS).distinct()
        return (
            requested
            if 2 * requested.count() < self.matrix.businesses.count()
            else None
        )

    def needed_sums(self) -> DataFrame:
        """Compute the link sums between each requested business and those its user has rated."""
        known_pairs = self.pairs.filter(F.col("business_mean").isNotNull())
        history_rows = with_history(
            known_pairs.select(PAIR_KEY),
            self.matrix.latest,
            plan_history_join(known_pairs),
        )
        return compute_link_sums(
            self.matrix, materialize(canonicalize_links(history_rows), "needed-links")
        )

    def rated_neighbours(self, links: DataFrame) -> DataFrame:
        """Return one row per pair and directed link to a business the user rated, with its score.

        This intersects the user's history with the business's links. The shorter list is expanded
        and used to probe the longer one, which keeps long histories and heavily linked businesses
        cheap.
        """
        counted_pairs = self.with_link_counts(links)
        short_history_pairs = counted_pairs.filter("n_businesses <= n_links")
        long_history_pairs = counted_pairs.filter("n_businesses > n_links")

        history_rows = with_history(
            short_history_pairs.select(PAIR_KEY),
            self.matrix.latest,
            plan_history_join(short_history_pairs),
        )
        link_join_key = plan_many_to_many_join(long_history_pairs, BUSINESS, "n_links")
        link_rows = link_join_key.join(long_history_pairs.select(PAIR_KEY), links)
        scores = self.matrix.latest.withColumnRenamed(BUSINESS, NEIGHBOUR)
        return self.with_links(history_rows, links).unionByName(
            (self._by_user + self.matrix.by_neighbour).join(link_rows, scores, "inner")
        )


class IndexedPairs(RequestedPairs):
    """Requested pairs whose IDs are encoded as integer indices in both the matrix and the pairs.

    Only ``answer`` restores the original IDs. Decode other results with ``numbering.named``.
    """

    def __init__(self, requests: DataFrame, ratings: DataFrame):
        self.numbering = indexer = IdIndexer(ratings, requests)
        with_ids = requests.withColumn("_ids", F.struct(*PAIR_KEY))
        indexed_requests, matrix = run_concurrently(
            requests.sparkSession,
            lambda: materialize(indexer.numbered(with_ids), "requests"),
            lambda: RatingMatrix.of(indexer.numbered(ratings)),
        )
        super().__init__(indexed_requests, matrix)

    def answer(self, pair_results: DataFrame) -> DataFrame:
        original_ids = {name: F.col("_ids")[name] for name in PAIR_KEY}
        return super().answer(pair_results).withColumns(original_ids).drop("_ids")


def plan_history_join(pairs: DataFrame) -> ManyToManyKey:
    """Plan the skew-aware join key for ``with_history``. ``pairs`` must have ``n_businesses``."""
    return plan_many_to_many_join(pairs, USER, "n_businesses")


def with_history(
    pairs: DataFrame, ratings: DataFrame, join_key: ManyToManyKey
) -> DataFrame:
    """Join each pair to its user's ratings, with the rated business as ``neighbour_id``."""
    return join_key.join(pairs, ratings.withColumnRenamed(BUSINESS, NEIGHBOUR))

"""Update similarities incrementally by applying signed deltas to the six sums behind each weight.

When a rating changes, its old products are subtracted from every link to another business the user
rated, and its new products are added. Only the histories of users with changed ratings are read.
The sums are integers, so any number of refreshes gives exactly the same result as a full rebuild.

Storing sums for all links would take a row for every pair of businesses in any history. Sums are
therefore *complete* only for links that met a support threshold in the initial build. Other links
count the raters they gain, and are recomputed once from their endpoints' ratings when they could
reach minimum support.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.columns import BUSINESS, NEIGHBOUR_KEY, NEIGHBOUR, PAIR_KEY, USER
from starcast.functions.pearson import SUM_COLUMNS, co_rating_terms
from starcast.operators.co_ratings import MIN_SUPPORT, CoRatings, distinct_endpoints
from starcast.operators.link_sums import compute_link_sums
from starcast.operators.matrix import RatingMatrix
from starcast.operators.numbering import IdIndexer
from starcast.operators.similarity import corated_weights, drop_self_loops
from starcast.operators.skew import (
    plan_join_keys,
    look_up,
    plan_many_to_many_join,
    prefilter_lookup_table,
)
from starcast.operators.updates import as_ratings
from starcast.sources.fingerprints import Fingerprint, record_source
from starcast.sources.scratch import materialize
from starcast.sources.versioned_table import VersionedTable


class StoredSimilarity:
    """Versioned ``sums`` and ``similarity`` tables, kept in sync with a ratings table.

    Args:
        spark: The Spark session.
        folder: Directory that holds the tables.
        tracked_support: Minimum number of common raters for a link to get complete sums in the
            initial build. With 1, no link is ever recomputed. Higher values make the table much
            smaller and exclude up to ``tracked_support - 1`` very long histories from the self-join.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tracked_support: int = MIN_SUPPORT // 2
    ):
        if not 1 <= tracked_support <= MIN_SUPPORT:
            raise ValueError(f"tracked_support must lie between 1 and {MIN_SUPPORT}")
        self._tracked_support = tracked_support
        self.sums = VersionedTable(
            spark, f"{folder}/sums", NEIGHBOUR_KEY, bucket_by=BUSINESS
        )
        self.similarity = VersionedTable(
            spark, f"{folder}/similarity", NEIGHBOUR_KEY, bucket_by=BUSINESS
        )
        record_source(
            spark, self.sums.path, Fingerprint(0, f"tracked from {tracked_support}")
        )

    def refresh(self, ratings: VersionedTable) -> None:
        """Update both tables to the ratings table's version, building them on the first run.

        Ratings are never deleted, so links never need to be removed.
        """
        target_version = ratings.version()
        stored_version = self.sums.version()
        if stored_version != target_version:
            sums = (
                self._built(ratings)
                if stored_version is None
                else self._moved(ratings, stored_version)
            )
            self.sums.write(materialize(sums, "link-sums"), target_version)
        stored_version = self.similarity.version()
        if stored_version != target_version:
            sums = (
                self.sums.read()
                if stored_version is None
                else self.sums.changes_since(stored_version)
            )
            supported = sums.filter(F.col("support") >= MIN_SUPPORT)
            self.similarity.write(corated_weights(supported), target_version)

    def beside_first_weights(self) -> DataFrame:
        """Return the current links with their ``old_support`` and ``old_weight`` from version 0."""
        baseline = self.similarity.read(0).toDF(
            *NEIGHBOUR_KEY, "old_support", "old_weight"
        )
        return self.similarity.read().join(baseline, NEIGHBOUR_KEY, "left")

    def _built(self, ratings: VersionedTable) -> DataFrame:
        current_ratings = as_ratings(ratings.read())
        indexer = IdIndexer(current_ratings)
        co_ratings = CoRatings(
            RatingMatrix.of(indexer.numbered(current_ratings)), self._tracked_support
        )
        sums = materialize(
            drop_self_loops(co_ratings.supported_sums()), "numbered-sums"
        )
        return _mark_complete(indexer.named(sums))

    def _moved(self, ratings: VersionedTable, stored_version: int) -> DataFrame:
        """Return updated sums for the links affected by rating changes after ``stored_version``."""
        deltas = materialize(
            compute_sum_deltas(read_changed_histories(ratings, stored_version)),
            "deltas",
        )
        stored = self.sums.read(only_for=deltas)
        stored = stored.select(
            *NEIGHBOUR_KEY, F.struct(*SUM_COLUMNS).alias("old"), "is_complete"
        )
        updated = deltas.join(
            prefilter_lookup_table(stored, deltas, NEIGHBOUR_KEY), NEIGHBOUR_KEY, "left"
        ).select(
            *NEIGHBOUR_KEY,
            *(
                (F.col(name) + F.zeroifnull(f"old.{name}")).alias(name)
                for name in SUM_COLUMNS
            ),
            F.coalesce("is_complete", F.lit(self._tracked_support == 1)).alias(
                "is_complete"
            ),
        )
        updated = materialize(updated.filter(F.col("support") > 0), "moved-sums")

        support_upper_bound = F.col("support") + self._tracked_support - 1
        needs_recompute = ~F.col("is_complete") & (support_upper_bound >= MIN_SUPPORT)
        links_to_recompute = updated.filter(needs_recompute)
        if links_to_recompute.isEmpty():
            return updated
        # RatingMatrix keeps the latest rating per pair, so only the endpoints' ratings are merged.
        new_ratings = as_ratings(ratings.changes_since(stored_version)).withColumn(
            "line_no", F.lit(1)
        )
        all_ratings = as_ratings(ratings.read(stored_version)).union(new_ratings)
        endpoint_ratings = _lookup_ratings(
            all_ratings,
            materialize(distinct_endpoints(links_to_recompute), "ends"),
            BUSINESS,
        )
        recomputed = compute_link_sums(
            RatingMatrix.of(endpoint_ratings), links_to_recompute
        )
        return updated.filter(~needs_recompute).unionByName(_mark_complete(recomputed))


def read_changed_histories(ratings: VersionedTable, since: int) -> DataFrame:
    """Read all ratings of users who rated after version ``since``, with ``old`` and ``new`` scores.

    The old score is null for a new pair. Only the buckets containing those users are read.
    """
    changes = ratings.changes_since(since).select(
        *PAIR_KEY, F.col("score").alias("new")
    )
    changes = materialize(changes, "delivered")
    users = materialize(changes.select(USER).distinct(), "changed-users")
    old_ratings = _lookup_ratings(ratings.read(since, only_for=users), users, USER)
    histories = old_ratings.select(*PAIR_KEY, F.col("score").alias("old")).join(
        changes, PAIR_KEY, "full"
    )
    return materialize(
        histories.withColumn("new", F.coalesce("new", "old")), "changed-histories"
    )


def compute_sum_deltas(histories: DataFrame) -> DataFrame:
    """Compute the ``SUM_COLUMNS`` deltas of each affected link from ``read_changed_histories``.

    The cost per user is the number of changed ratings times the length of the user's history.
    """
    changed = histories.filter(~F.col("new").eqNullSafe(F.col("old")))
    history_lengths = histories.groupBy(USER).agg(F.count("*").alias("n_businesses"))
    changed = materialize(look_up(changed, (USER, history_lengths)), "changed-ratings")
    rating = F.struct(BUSINESS, "old", "new")
    rating_pairs = plan_many_to_many_join(changed, USER, "n_businesses").join(
        changed.select(*PAIR_KEY, rating.alias("own")),
        histories.select(USER, F.col(BUSINESS).alias(NEIGHBOUR), rating.alias("other")),
    )
    # Two changed ratings by the same user match in both orders; keep one to avoid double counting.
    is_other_unchanged = F.col("other.new").eqNullSafe(F.col("other.old"))
    rating_pairs = rating_pairs.filter(
        is_other_unchanged | (F.col(BUSINESS) < F.col(NEIGHBOUR))
    )

    is_forward = F.col(BUSINESS) < F.col(NEIGHBOUR)
    x = F.when(is_forward, F.col("own")).otherwise(F.col("other"))
    y = F.when(is_forward, F.col("other")).otherwise(F.col("own"))
    was_corated = x["old"].isNotNull() & y["old"].isNotNull()

    def sum_delta(new_term: Column, old_term: Column, name: str) -> Column:
        return F.sum(
            F.when(was_corated, new_term - old_term).otherwise(new_term)
        ).alias(name)

    new_terms, old_terms = (
        co_rating_terms(x[field], y[field]) for field in ("new", "old")
    )
    endpoints = F.least(*NEIGHBOUR_KEY).alias(BUSINESS), F.greatest(
        *NEIGHBOUR_KEY
    ).alias(NEIGHBOUR)
    return rating_pairs.groupBy(*endpoints).agg(
        *map(sum_delta, new_terms, old_terms, SUM_COLUMNS)
    )


def _lookup_ratings(ratings: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    (by_id,) = plan_join_keys(ratings, key)
    return by_id.join(ratings, ids, "left_semi")


def _mark_complete(sums: DataFrame) -> DataFrame:
    return sums.withColumn("is_complete", F.lit(True))

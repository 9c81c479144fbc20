"""Pack document pieces into few training sequences using bulk-synchronous best-fit bin packing.

Each iteration range-partitions the pending pieces together with the gaps (remaining capacity) of
the open sequences, sorted by descending size. In that order, each piece takes the nearest preceding
gap not taken by an earlier piece, which is the tightest fit, so sort order resolves contention for
a gap. This is equivalent to bracket matching and needs no sequential pass: each partition derives
the nesting depth of its rows from the counts of the preceding partitions, and a piece is matched to
the previous row at the same depth. The longest unmatched pieces open new sequences, the gaps are
updated, and the next iteration begins.

Each iteration places all pieces of the longest size class, so the number of iterations depends on
the capacity rather than the data volume: about a dozen for 2048 tokens.
"""

import functools
import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from starcast.sources.scratch import materialize

# When fewer than this many pieces fit in a sequence, open sequences for one size class at a time.
_LARGE_CLASSES = 8


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, contiguous from 0 in each sequence.

    ``pieces`` must have a ``length`` from 1 to ``capacity``; null or out-of-range values raise
    ``ValueError``. All columns are preserved, and duplicate rows are treated as separate pieces.
    Ties in length are broken by read order. Sequence ids start at 0. Empty input gives empty output.
    """
    indexed_df = pieces.select(F.monotonically_increasing_id(), F.struct("*"))
    indexed_df = materialize(indexed_df.toDF("id", "all"), "pieces")
    items = indexed_df.select(
        F.lit(True).alias("is_piece"),
        "id",
        F.col("all.length").cast("long").alias("size"),
    )

    placement_dfs = [
        items.select("id", "size", "size").toDF("id", "sequence_id", "offset").limit(0)
    ]
    n_sequences = 0
    while True:
        piece_counts, gap_counts = _sizes(items, capacity)
        if not piece_counts:
            break
        depth_df, unmatched_counts = _match_pieces_to_gaps(
            _expand_gaps_to_slots(items, piece_counts, gap_counts)
        )
        pieces_per_sequence = capacity // max(piece_counts)
        n_new = _count_sequences_to_open(unmatched_counts, max(piece_counts), capacity)
        step_df = materialize(
            _assign_placements(
                depth_df, n_sequences, n_new, pieces_per_sequence, capacity
            ),
            "step",
        )
        placement_dfs.append(
            step_df.filter("is_piece").dropna().select("id", "sequence_id", "offset")
        )
        items = _get_remaining_items(step_df)
        n_sequences = n_sequences + n_new

    placements_df = materialize(
        functools.reduce(DataFrame.union, placement_dfs), "places"
    )
    packed = F.col("all").withField("sequence_id", F.col("sequence_id"))
    packed = packed.withField("offset", F.col("offset"))
    return (
        indexed_df.join(placements_df, "id")
        .select(packed.alias("packed"))
        .select("packed.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces and their ``ids`` into ``(sequence_id, length, ids, documents)``.

    ``documents`` lists the ``offset``, ``doc_id`` and ``piece`` of each part, for attention masks.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("documents"),
    )


def _sizes(items: DataFrame, capacity: int) -> tuple[Counter, Counter]:
    """Count pieces and gaps by size, raising if a piece's size is null or out of range."""
    size = F.when(F.col("size").between(1, capacity), F.col("size")).alias("size")
    piece_counts, gap_counts = Counter(), Counter()
    for is_piece, size, n in items.groupBy("is_piece", size).count().collect():
        (piece_counts if is_piece else gap_counts)[size] = n
    if None in piece_counts:
        raise ValueError(
            f"{piece_counts[None]} pieces have no length from 1 to {capacity}"
        )
    return piece_counts, gap_counts


def _expand_gaps_to_slots(
    items: DataFrame, piece_counts: Counter, gap_counts: Counter
) -> DataFrame:
    """Explode each gap into one row per piece guaranteed to fit, capped based on the piece count."""
    max_length = max(piece_counts)

    def count_slots(max_per_gap: int) -> int:
        return sum(
            min(max_per_gap, size // max_length) * n for size, n in gap_counts.items()
        )

    max_per_gap = 1
    while count_slots(max_per_gap) < min(
        piece_counts.total(), count_slots(2 * max_per_gap)
    ):
        max_per_gap *= 2
    n_slots = F.greatest(
        F.lit(1), F.least(F.lit(max_per_gap), F.floor(F.col("size") / max_length))
    )
    usable_df = items.filter(F.col("size") >= min(piece_counts))
    return usable_df.withColumn("seat", F.explode(F.sequence(F.lit(1), n_slots))).drop(
        "seat"
    )


def _match_pieces_to_gaps(items: DataFrame) -> tuple[DataFrame, Counter]:
    """Add sort position (``place``) and nesting ``depth``, and count unmatched pieces by size."""
    sort_keys = [F.desc("size"), "is_piece", "id"]
    ranked_df = items.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ranked_df = ranked_df.withColumns(
        {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    ranked_df = materialize(ranked_df, "ranges")

    # A run is the rows of one type (piece or gap) and size in one partition, so there are at most
    # two runs per size plus one per partition. This bounds the collect and broadcast below.
    run_keys = ["range", "size", "is_piece"]
    runs_df = ranked_df.groupBy(run_keys).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    start_depths, unmatched_counts = _compute_start_depths(
        sorted(runs_df.collect(), key=lambda run: run.first)
    )
    start_depths = ranked_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(start_depths)
    )

    rank = F.col("place") - F.col("first")
    depth = F.col("origin") + F.when(F.col("is_piece"), -rank).otherwise(rank + 1)
    joined_df = ranked_df.join(F.broadcast(start_depths), run_keys)
    return (
        joined_df.select("is_piece", "id", "size", "place", depth.alias("depth")),
        unmatched_counts,
    )


def _compute_start_depths(runs: list[Row]) -> tuple[list[dict], Counter]:
    """Compute each run's start depth. Pieces that reach a new minimum depth count as unmatched."""
    start_depths = []
    unmatched_counts = Counter()
    depth = 0
    min_depth = 0
    for run in runs:
        start_depths.append({**run.asDict(), "origin": depth})
        depth += -run.n if run.is_piece else run.n
        if depth < min_depth:
            unmatched_counts[run.size] += min_depth - depth
            min_depth = depth
    return start_depths, unmatched_counts


def _count_sequences_to_open(
    unmatched_counts: Counter, max_length: int, capacity: int
) -> int:
    """Count new sequences for the longest size class only, leaving shorter pieces to fill gaps."""
    pieces_per_sequence = capacity // max_length
    n_in_class = sum(
        n
        for size, n in unmatched_counts.items()
        if capacity // size == pieces_per_sequence
    )
    n_new = math.ceil(n_in_class / pieces_per_sequence)
    if pieces_per_sequence >= _LARGE_CLASSES:
        n_tokens = sum(
            size * n for size, n in unmatched_counts.items() if 2 * size > max_length
        )
        n_new = max(n_new, math.ceil(n_tokens / capacity))
    return n_new


def _assign_placements(
    depth_df: DataFrame,
    n_sequences: int,
    n_new: int,
    pieces_per_sequence: int,
    capacity: int,
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset``. Each sequence's last row holds its new ``gap``."""
    # Gaps and pieces alternate at each depth, so a window partition has at most two rows per size.
    depth_window = Window.partitionBy("depth").orderBy("place")
    current_item = F.struct("id", "size")
    unmatched_rank = -F.col("depth")
    new_sequence = F.struct(
        (n_sequences + F.floor(unmatched_rank / pieces_per_sequence)).alias("id"),
        F.lit(capacity).cast("long").alias("size"),
    )
    target_gap = F.coalesce(
        F.lag(current_item).over(depth_window),
        F.when(unmatched_rank < n_new * pieces_per_sequence, new_sequence),
    )
    matched_df = depth_df.withColumn(
        "home", F.when(F.col("is_piece"), target_gap).otherwise(current_item)
    )

    # Give each unassigned piece a unique partition key to avoid skew from null keys.
    sequence_window = Window.partitionBy(
        F.coalesce("home.id", -1 - F.col("id"))
    ).orderBy("place")
    length = F.when(F.col("is_piece"), F.col("size")).otherwise(0)
    remaining = F.col("home.size") - F.sum(length).over(sequence_window)
    return matched_df.select(
        "is_piece",
        "id",
        "size",
        F.col("home.id").alias("sequence_id"),
        (capacity - remaining - length).alias("offset"),
        F.when(F.lead("place").over(sequence_window).isNull(), remaining)
        .otherwise(0)
        .alias("gap"),
    )


def _get_remaining_items(step_df: DataFrame) -> DataFrame:
    """Return the unassigned pieces and open gaps for the next iteration."""
    pending_df = step_df.filter(F.col("sequence_id").isNull()).select(
        "is_piece", "id", "size"
    )
    return pending_df.union(
        step_df.filter(F.col("gap") > 0).select(F.lit(False), "sequence_id", "gap")
    )

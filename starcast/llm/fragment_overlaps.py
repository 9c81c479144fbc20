"""Intersection sizes of set pairs, counted per fragment and summed per pair.

The first set of each pair is the build side and the second is the probe side. Build sets with a
common probe set are grouped into blocks. A block holds its parts of one fragment in memory while
the probe parts are streamed against them. Each part is therefore shuffled once per block, for all
of its pairs there, and only a count is shuffled per pair. A build set with very many probe sets is
replicated across several salt buckets (``lane``), so that no single task processes them all.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.stored import MaterializedTable, store
from starcast.llm.text_arrays import (
    Batches,
    limit_batch_size,
    mix_hashes,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from starcast.operators.skew import plan_join_keys
from starcast.settings import shuffle_partitions

# Blocks are capped by build set count and shingle count, but always hold at least one build set.
_BLOCK_HOSTS = 256
_BLOCK_SHINGLES = 1 << 22
_LANE_GUESTS = 4096
_PROBE_BATCH_SIZE = 1 << 19

_OVERLAP_COLUMNS = ["a", "b", "total", "overlap"]


def count_overlaps(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(a, b, total, overlap)`` for the distinct pairs ``(a, b, total)`` that intersect.

    ``sets`` holds each ``node`` with its ``parts``, one per fragment. ``total`` is the sum of a
    pair's two set sizes.
    """
    limit_batch_size(sets.sparkSession)
    routes = store(plan_set_routing(pairs), "trips")
    routed_nodes = MaterializedTable(
        routes.rows.select("node").distinct(), routes.n_rows
    )
    sets = sets.select("node", "parts").join(routed_nodes.side, "node", "left_semi")
    (node_key,) = plan_join_keys(routes.rows, "node")
    return (
        node_key.join(routes.rows, sets.hint("merge"), "inner")
        .select(
            "lane", "node", "hosts", F.posexplode("parts").alias("fragment", "part")
        )
        .select(F.xxhash64("lane", "fragment").alias("venue"), "node", "hosts", "part")
        # This stage is compute-heavy for its input size, so partitions must not be coalesced by size.
        .repartition(shuffle_partitions(sets.sparkSession), "venue")
        .sortWithinPartitions("venue", F.col("hosts").isNotNull())
        .mapInArrow(
            _count_partition_overlaps,
            ", ".join(f"{name} LONG" for name in _OVERLAP_COLUMNS),
        )
        .groupBy("a", "b", "total")
        .agg(F.sum("overlap").alias("overlap"))
    )


def plan_set_routing(pairs: DataFrame) -> DataFrame:
    """Return ``(lane, node, hosts)``: each set's buckets and the build sets it probes, null on build rows."""
    build_nodes = pairs.groupBy("a").agg(
        F.min("b").alias("anchor"),
        F.floor(_BLOCK_SHINGLES / _next_power_of_two(F.max("total"))).alias("room"),
        _next_power_of_two(F.ceil(F.count("*") / _LANE_GUESTS)).alias("n_lanes"),
    )
    build_nodes = build_nodes.withColumn(
        "room", F.greatest(F.lit(1), F.least("room", F.lit(_BLOCK_HOSTS)))
    )
    ordered = build_nodes.orderBy("room", "n_lanes", "anchor", "a")
    ordered = ordered.withColumn("place", F.monotonically_increasing_id())
    block_id = F.xxhash64("room", "n_lanes", F.expr("place div room"))
    blocks = store(ordered.select("a", "n_lanes", block_id.alias("block")), "blocks")

    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_lanes") - 1))
    build_routes = blocks.rows.withColumn("lane", all_salts)
    probe_bucket = F.xxhash64("block", F.pmod(F.xxhash64("b"), F.col("n_lanes")))
    probe_routes = (
        blocks.look_up(pairs, "a", "inner")
        .groupBy(probe_bucket.alias("lane"), F.col("b").alias("node"))
        .agg(F.collect_list(F.struct("a", "total")).alias("hosts"))
    )
    return probe_routes.union(
        build_routes.select(F.xxhash64("block", "lane"), "a", F.lit(None))
    )


def _next_power_of_two(number: Column) -> Column:
    return F.pow(2.0, F.ceil(F.log2(number))).cast("long")


class _FragmentBatch:
    """The set parts in a batch. Keys combine a shingle with a build node, to match only that node."""

    def __init__(self, parts: pa.Array):
        self.sizes = pc.list_value_length(parts).to_numpy()
        self._starts = sizes_to_offsets(self.sizes)
        self._shingles = parts.flatten().to_numpy().view(np.uint64)

    def keys(self, rows: np.ndarray, build_nodes: np.ndarray) -> np.ndarray:
        sizes = self.sizes[rows]
        shingles = self._shingles[concat_ranges(self._starts[rows], sizes)]
        return shingles + np.repeat(mix_hashes(build_nodes.view(np.uint64)), sizes)


def _count_partition_overlaps(batches: Batches) -> Batches:
    """Count overlaps in a partition sorted by the group key ``venue``, with build rows first."""
    build_keys = np.empty(0, np.uint64)
    current_group = None
    for batch in batches:
        group_ids = batch["venue"].to_numpy()
        nodes = batch["node"].to_numpy()
        parts = _FragmentBatch(batch["part"])
        build_rows = np.flatnonzero(
            batch["hosts"].is_null().to_numpy(zero_copy_only=False)
        )
        if len(build_rows):
            build_keys = np.sort(
                np.concatenate([build_keys, parts.keys(build_rows, nodes[build_rows])])
            )
        if len(build_keys):
            yield from _probe_overlaps(batch, parts, build_keys)
        if group_ids[-1] != current_group:
            current_group = group_ids[-1]
            build_rows = build_rows[group_ids[build_rows] == group_ids[-1]]
            build_keys = np.sort(parts.keys(build_rows, nodes[build_rows]))


def _probe_overlaps(
    batch: pa.RecordBatch, parts: _FragmentBatch, build_keys: np.ndarray
) -> Batches:
    targets = batch["hosts"].flatten()
    probe_rows = pc.list_parent_indices(batch["hosts"]).to_numpy()
    starts = run_starts(
        sizes_to_offsets(parts.sizes[probe_rows])[:-1] // _PROBE_BATCH_SIZE
    )
    for start, end in itertools.pairwise([*starts.tolist(), len(probe_rows)]):
        rows, (build_nodes, totals) = (
            probe_rows[start:end],
            targets[start:end].flatten(),
        )
        probe_keys = parts.keys(rows, build_nodes.to_numpy())
        is_shared = (
            build_keys.take(np.searchsorted(build_keys, probe_keys), mode="clip")
            == probe_keys
        )
        overlaps = np.diff(
            sizes_to_offsets(is_shared)[sizes_to_offsets(parts.sizes[rows])]
        )
        counts = pa.record_batch(
            [build_nodes, batch["node"].take(rows), totals, overlaps], _OVERLAP_COLUMNS
        )
        yield counts.filter(overlaps > 0)

"""An exact Jaccard self-join over word shingles, using vertical partitioning.

The shingle hash space is range-partitioned into fragments, and every set is split into one part per
fragment. The overlap of two sets is counted per fragment, wherever those parts are co-located, and
summed per pair (Rong et al., 2017). Five lossless filters prune the candidate pairs:

1. A document with too many shingles that occur in no other document cannot match anything.
2. Documents with identical sets are collapsed into one node.
3. Prefix and positional filtering: matching sets share one of their rarest shingles, early enough
   in both (Xiao et al., 2008). Of the shingles that occur in exactly the same sets, such as those
   of a shared passage, only the first is needed.
4. Sets already in the same connected component are not compared. Sets that share a rare shingle are
   first compared with the most typical of them, the hub. Only those left outside the hub's
   component are then compared with the others, 32 times as many in each round. A large group of
   near duplicates therefore costs about one comparison per member.
5. Parity bitmaps over 2,048 fine-grained fragments give a lower bound on how much two sets differ.
   This rejects texts that merely share some passages, without reading their sets.

No pair is counted twice. Shingles are compared by 64-bit hashes.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.documents import (
    ID,
    deduplicate_groups,
    plain_id,
    row_key,
    text_or_empty,
)
from starcast.llm.fragment_overlaps import count_overlaps
from starcast.llm.fragment_parities import compute_parity_bitmaps, filter_by_parity
from starcast.llm.link_groups import label_components
from starcast.llm.shingles import (
    count_exclusive_shingles,
    assign_fragments,
    shingle_sets,
)
from starcast.llm.stored import MaterializedTable, store
from starcast.llm.text_arrays import Batches, sizes_to_offsets, split_batches
from starcast.operators.skew import (
    counted_join_key,
    plan_many_to_many_join,
    tiled_self_join,
)
from starcast.sources.scratch import materialize

_ROUND_GROWTH_FACTOR = 32

# Sets that share a shingle are compared in tiles of about this many per side.
_TILE_SIZE = 128

_SET_SCHEMA = (
    "row STRUCT<id: LONG, text_hash: LONG>, size LONG, digest BINARY, "
    "parts ARRAY<ARRAY<LONG>>, parities ARRAY<LONG>"
)


@dataclass(frozen=True)
class _PrefixIndex:
    """The documents pruned by the first filter (``lonely``), and the rest indexed for the join."""

    lonely: DataFrame
    sets: DataFrame
    nodes: MaterializedTable
    postings: DataFrame
    percent: int


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, n_fragments: int = 8
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    n-grams of ``shingle_words`` words, or its whole text as one shingle if it has fewer words. Two
    documents match if their intersection is at least ``min_percent`` of their union, and
    ``component_id`` is the smallest id in the connected component of matches.

    Null, empty or blank texts have no shingles and match nothing. Null ids sort last. Rows that
    share an id are separate documents, and repeated rows are each returned. Long texts are not
    truncated, and an empty input returns no rows.
    """
    index = _build_index(docs, shingle_words, min_percent, n_fragments)
    return (
        index.lonely.select("id", "n_shingles", F.col("id").alias("component_id"))
        .union(_assign_components(index).select("row.id", "size", "keeper.id"))
        .select(
            plain_id(F.col("id")).alias(ID),
            "n_shingles",
            plain_id(F.col("component_id")).alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, n_fragments: int = 8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of near duplicates."""
    members = _assign_components(
        _build_index(docs, shingle_words, min_percent, n_fragments)
    )
    members = members.filter(F.col("size") > 0)
    return deduplicate_groups(
        docs, members.withColumn("kept", F.col("row") == F.col("keeper"))
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, n_fragments: int = 8
) -> DataFrame:
    """Return ``(doc_id, other_id, jaccard)`` per ``find_near_duplicates`` match, smaller id first.

    Documents with identical sets are represented by their smallest id, which is paired once with
    each of the others. Every match between different sets is listed, so the output is quadratic in
    the size of a near-duplicate group; do not use it if you only need the groups.
    """
    index = _build_index(docs, shingle_words, min_percent, n_fragments)
    posting_cols = ["node", "size", "rest"]
    hub_pairs = index.postings.select(
        *posting_cols, F.col("hub").dropFields("n_rarer").alias("other")
    )
    postings = index.postings.select("shingle", "n_holders", *posting_cols)
    non_hub_pairs = tiled_self_join(
        postings, "shingle", "node", F.col("n_holders")
    ).filter("a.node < b.node")
    non_hub_pairs = non_hub_pairs.select(
        *(f"a.{name}" for name in posting_cols), F.col("b").dropFields("n_holders")
    )
    edges = _verified(index, _candidates(hub_pairs.union(non_hub_pairs), min_percent))

    edges = materialize(edges, "links")
    node_doc_ids = index.nodes.rows.select("node", "first.id")
    for endpoint in "ab":
        edges = MaterializedTable(
            node_doc_ids.toDF(endpoint, f"id_{endpoint}"), index.nodes.n_rows
        ).look_up(edges, endpoint)
    duplicates = index.sets.select("digest", "row", F.col("node").alias("own"))
    duplicates = index.nodes.look_up(duplicates, "digest", "inner").filter(
        "row != first"
    )
    ordered_ids = F.least("id_a", "id_b"), F.greatest("id_a", "id_b")
    return (
        edges.select("id_a", "id_b", "jaccard")
        .union(duplicates.select("first.id", "row.id", F.lit(1.0)))
        .select(*map(plain_id, ordered_ids), "jaccard")
        .toDF(ID, "other_id", "jaccard")
        .distinct()
    )


def _build_index(
    docs: DataFrame, width: int, min_percent: int, n_fragments: int
) -> _PrefixIndex:
    if width < 1 or n_fragments < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "need a word per shingle, a fragment, and a percentage from 1 to 100"
        )
    texts = docs.select(row_key(docs).alias("row"), text_or_empty(docs).alias("text"))
    texts = texts.withColumn("id", F.col("row.id"))
    shingle_stats = materialize(count_exclusive_shingles(texts, width), "census")
    size = F.col("n_shingles")
    too_few_shared = 100 * (size - F.col("n_private")) < min_percent * size
    is_singleton = (F.col("n_rows") == 1) & ((size == 0) | too_few_shared)
    candidate_ids = store(shingle_stats.filter(~is_singleton).select("id"), "suspects")

    sets = _build_fragmented_sets(
        texts.join(candidate_ids.side, "id", "left_semi"), width, n_fragments
    )
    nodes = sets.filter(F.col("size") > 0).groupBy("digest")
    nodes = store(
        nodes.agg(F.min("node").alias("node"), F.min("row").alias("first")), "nodes"
    )
    postings = _build_prefix_postings(
        sets.join(nodes.side, "node", "left_semi"), min_percent
    )
    return _PrefixIndex(
        shingle_stats.filter(is_singleton), sets, nodes, postings, min_percent
    )


def _assign_components(index: _PrefixIndex) -> DataFrame:
    """Return ``(row, size, keeper)`` per indexed document; ``keeper`` is its component's smallest key."""
    labelled = materialize(
        _with_component_label(index.nodes.rows, _find_connected_components(index)),
        "labelled",
    )
    canonical_rows = store(
        labelled.groupBy("label").agg(F.min("first").alias("keeper")), "keepers"
    )
    canonical_rows = store(
        canonical_rows.look_up(labelled, "label").select("digest", "keeper"), "keepers"
    )
    members = canonical_rows.look_up(index.sets.drop("parts", "parities"), "digest")
    canonical_key = F.coalesce("keeper", "row").alias("keeper")
    return members.select("row", "size", canonical_key)


def _build_fragmented_sets(texts: DataFrame, width: int, n_fragments: int) -> DataFrame:
    """Build each text's shingle set, one part per fragment, with a ``digest`` and a ``node`` id."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            hashes, sizes = shingle_sets(batch["text"], width)
            first_part_indices = np.repeat(np.arange(len(sizes)) * n_fragments, sizes)
            part_sizes = np.bincount(
                first_part_indices + assign_fragments(hashes, n_fragments),
                minlength=len(sizes) * n_fragments,
            )
            parts = pa.ListArray.from_arrays(
                sizes_to_offsets(part_sizes), hashes.view(np.int64)
            )
            bounds = itertools.pairwise(sizes_to_offsets(sizes).tolist())
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "size": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(hashes[start:end])
                        for start, end in bounds
                    ],
                    "parts": pa.ListArray.from_arrays(
                        np.arange(len(sizes) + 1) * n_fragments, parts
                    ),
                    "parities": compute_parity_bitmaps(hashes, sizes),
                }
            )

    sets = texts.select("row", "text").mapInArrow(shingle_batches, _SET_SCHEMA)
    return materialize(sets.withColumn("node", F.monotonically_increasing_id()), "sets")


def _build_prefix_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Build postings for the prefix (rarest) shingles of each set that are in another prefix too.

    ``rest`` counts the set's shingles from this one on, rarest first. The ``hub`` is the set with
    the fewest rarer shingles. Shingles that occur in the same sets are keyed by one hash of those sets.
    """
    shingles = sets.select(
        "node", "size", F.explode(F.flatten("parts")).alias("shingle")
    )
    doc_freq = F.count("*").alias("n_holders")
    # Nearly all shingles occur in one or two sets. Ranking those equally keeps this table small.
    shingle_counts = shingles.groupBy("shingle").agg(
        doc_freq, F.bit_xor(F.xxhash64("node")).alias("kin")
    )
    by_rarity = Window.partitionBy("node").orderBy(
        F.asc_nulls_first("n_holders"), "shingle"
    )
    rank = F.rank().over(by_rarity)
    row_number = F.row_number().over(by_rarity)
    prefixes = (
        _join_shingle_counts(
            shingles, shingle_counts.filter(F.col("n_holders") > 2), "left"
        )
        .select(
            "node", "size", "n_holders", F.coalesce("kin", "shingle").alias("shingle")
        )
        .withColumns({"rest": F.col("size") + 1 - rank, "is_first": rank == row_number})
        .filter(
            F.col("is_first") & (100 * F.col("rest") >= min_percent * F.col("size"))
        )
        .drop("n_holders", "is_first")
    )
    prefixes = materialize(prefixes, "rarest")
    hub_candidate = F.struct(
        (F.col("size") - F.col("rest")).alias("n_rarer"), "node", "size", "rest"
    )
    hubs = prefixes.groupBy("shingle").agg(F.min(hub_candidate).alias("hub"), doc_freq)
    postings = _join_shingle_counts(
        prefixes, hubs.filter(F.col("n_holders") > 1), "inner"
    )
    return materialize(postings.filter(F.col("node") != F.col("hub.node")), "postings")


def _join_shingle_counts(shingles: DataFrame, counts: DataFrame, how: str) -> DataFrame:
    """Join shingles to their frequencies (``n_holders``), which also decide which keys to salt."""
    counts = materialize(counts, "holders")
    n_rows = counts.agg(F.zeroifnull(F.sum("n_holders"))).first()[0]
    return counted_join_key(counts, "shingle", "n_holders", n_rows).join(
        shingles, counts, how
    )


def _find_connected_components(index: _PrefixIndex) -> MaterializedTable:
    """Return ``(node, label)`` for the nodes that have matches, with one label per component."""
    postings = index.postings
    min_percent = index.percent
    pairs = _candidates(postings.withColumnRenamed("hub", "other"), min_percent)
    labels = label_components(_verified(index, pairs).select("a", "b"))
    checked_pairs = [pairs]

    # A set's approximate rank among a shingle's postings decides the round in which it is compared.
    approx_rank = F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2**40 * F.col("n_holders")
    unresolved = postings.withColumn("hub", F.col("hub.node"))
    rank_start = 0
    while True:
        unresolved = unresolved.filter(F.col("n_holders") > max(2, rank_start))
        unresolved = _with_component_label(
            _with_component_label(unresolved, labels, "hub", "inside"), labels
        )
        materialized = store(
            unresolved.filter(F.col("label") != F.col("inside")), "outsiders"
        )
        if not materialized.n_rows:
            return labels

        unresolved = materialized.rows
        rank_end = _ROUND_GROWTH_FACTOR * max(1, rank_start)
        targets = postings.filter(
            (approx_rank >= rank_start) & (approx_rank < rank_end)
        )
        unresolved_shingles = MaterializedTable(
            unresolved.select("shingle").distinct(), materialized.n_rows
        )
        targets = _with_component_label(
            unresolved_shingles.look_up(targets, "shingle", "left_semi"), labels
        )
        pairs = _candidates(
            _generate_candidate_pairs(index, unresolved, targets, rank_end),
            min_percent,
            checked_pairs,
        )
        if pairs.n_rows:
            labels = label_components(
                _verified(index, pairs).select("a", "b").union(labels.rows)
            )
            checked_pairs.append(pairs)
        rank_start = rank_end


def _generate_candidate_pairs(
    index: _PrefixIndex, unresolved: DataFrame, targets: DataFrame, rank_end: int
) -> DataFrame:
    """Pair unresolved sets with targets in other components, by shingle, and filter by parity."""

    def group_into_tiles(
        postings: DataFrame, max_postings: Column, side: str
    ) -> DataFrame:
        tile_id = F.pmod(
            F.xxhash64("shingle", "node"), F.ceil(max_postings / _TILE_SIZE)
        )
        return (
            postings.join(index.sets.select("node", "parities"), "node")
            .groupBy("shingle", tile_id.alias(f"pack_of_{side}"))
            .agg(
                F.collect_list(
                    F.struct("node", "size", "rest", "label", "parities")
                ).alias(side)
            )
        )

    n_targets = F.least("n_holders", F.lit(rank_end))
    left = group_into_tiles(unresolved, F.col("n_holders"), "ours")
    right = group_into_tiles(targets, n_targets, "theirs")
    join_key = plan_many_to_many_join(
        unresolved.withColumn("n_others", n_targets), "shingle", "n_others"
    )
    return filter_by_parity(join_key.join(left, right.hint("merge")), index.percent)


def _with_component_label(
    df: DataFrame, labels: MaterializedTable, node: str = "node", label: str = "label"
) -> DataFrame:
    """Set ``label`` to the component label of ``node``. An unmatched node is its own label."""
    joined = MaterializedTable(labels.rows.toDF(node, "found"), labels.n_rows).look_up(
        df, node
    )
    return joined.withColumn(label, F.coalesce("found", node)).drop("found")


def _is_enough(overlap: Column, total_size: Column, min_percent: int) -> Column:
    return (100 + min_percent) * overlap >= min_percent * total_size


def _candidates(
    posting_pairs: DataFrame,
    min_percent: int,
    checked_pairs: Sequence[MaterializedTable] = (),
) -> MaterializedTable:
    """Return the pairs that could match if the shingle they joined on is the first they share.

    Each pair appears in one direction only, and is excluded if already checked in either direction.
    """
    total = (F.col("size") + F.col("other.size")).alias("total")
    pair_key = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    pairs = (
        posting_pairs.filter(
            _is_enough(F.least("rest", "other.rest"), total, min_percent)
        )
        .select(F.col("node").alias("a"), F.col("other.node").alias("b"), total)
        .groupBy(*pair_key)
        .agg(
            F.min("a").alias("a"), F.max("b").alias("b"), F.max("total").alias("total")
        )
    )
    for checked in checked_pairs:
        pairs = pairs.join(checked.rows.select(*pair_key), ["low", "high"], "left_anti")
    return store(pairs.select("a", "b", "total"), "candidates")


def _verified(index: _PrefixIndex, pairs: MaterializedTable) -> DataFrame:
    """Return ``(a, b, jaccard)`` for pairs whose overlap over all fragments meets the threshold."""
    overlap, total = F.col("overlap"), F.col("total")
    return (
        count_overlaps(index.sets, pairs.rows)
        .filter(_is_enough(overlap, total, index.percent))
        .select("a", "b", (overlap / (total - overlap)).alias("jaccard"))
    )

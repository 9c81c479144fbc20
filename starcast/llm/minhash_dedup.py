"""Near-duplicate detection, with LSH forest candidates verified against full shingle sets.

1. Compute a MinHash signature for every text. Documents with identical sets share one node.
2. Generate candidate pairs from each node's neighbours in the forest, by longest common prefix.
3. Verify candidates in rounds, most similar first. Pairs already in the same component are
   skipped, so a large cluster of near-duplicates costs about one comparison per member.
4. An oversized region (LSH bucket) yields only some of its pairs. If it still contains several
   components, compare the nodes outside the largest one with a growing sample of the region, until
   they join that component or have been compared with every member. The adaptive depth therefore
   adds no false negatives.

Full sets are shuffled only for pairs whose compact profiles pass three filters: the sketches must
be close, both sets need enough shingles that also occur in another node, and their parity bitmaps
must differ in few enough bits (Sandes, Teodoro and Melo, 2020). There are no false positives, and
each match is missed with probability at most ``LSHForest.max_miss``. Shingles are compared by
64-bit hashes.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import (
    ID,
    TEXT,
    deduplicate_groups,
    plain_id,
    row_key,
    text_or_empty,
)
from starcast.llm.link_groups import label_components
from starcast.llm.lsh_forest import LSHForest
from starcast.llm.shingles import shingle_sets
from starcast.llm.stored import MaterializedTable, store
from starcast.llm.text_arrays import (
    Batches,
    binary_array,
    limit_batch_size,
    mix_hashes,
    sizes_to_offsets,
    split_batches,
)
from starcast.operators.ranking import top_k
from starcast.operators.skew import plan_join_keys, plan_many_to_many_join
from starcast.sources.scratch import materialize

# Candidates verified per component in each initial round. The final round verifies all the rest.
_ROUND_QUOTAS = (1, 8, 64)

# A node outside its region's largest component is first compared with about this many members.
# The sample size is then multiplied by the growth factor in each iteration.
_FIRST_MEETINGS = 2048
_CANDIDATE_GROWTH_FACTOR = 16

# A parity bitmap has at least four bits per shingle.
_SHINGLES_PER_WORD = 16

_SIGNATURE_SCHEMA = (
    "row STRUCT<id: LONG, text_hash: LONG>, size LONG, digest BINARY, "
    "signature BINARY, sketch ARRAY<LONG>"
)
_SET_SCHEMA = "node LONG, shingles ARRAY<LONG>, parity ARRAY<LONG>"


def find_minhash_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: LSHForest | None = None
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its
    distinct n-grams of ``shingle_words`` words, or all its words as one shingle if it has fewer.
    Two documents match if their Jaccard similarity is at least ``forest.min_percent`` percent (80
    by default). ``component_id`` is the smallest id in the connected component of matches, and
    ``kept`` is true for rows with that id.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated.
    Null ids sort last. Rows that share an id are separate documents, and duplicate rows each get an
    output row. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    doc_id = F.col("row.id")
    canonical_id = F.col("keeper.id")
    return _assign_components(docs, shingle_words, forest or LSHForest()).select(
        plain_id(doc_id).alias(ID),
        F.col("size").alias("n_shingles"),
        plain_id(canonical_id).alias("component_id"),
        (doc_id == canonical_id).alias("kept"),
    )


def drop_minhash_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: LSHForest | None = None
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, per ``find_minhash_duplicates`` component."""
    members = _assign_components(docs, shingle_words, forest or LSHForest()).filter(
        F.col("size") > 0
    )
    return deduplicate_groups(
        docs, members.withColumn("kept", F.col("row") == F.col("keeper"))
    )


def parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap per set, a power-of-two number of words wide, where each hash flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference. XORing the two halves of a bitmap gives the bitmap of the next smaller width.
    """
    widths = 2 ** np.ceil(np.log2(np.maximum(sizes / _SHINGLES_PER_WORD, 1))).astype(
        np.int64
    )
    offsets = sizes_to_offsets(widths)
    bits = (mix_hashes(hashes) >> np.uint64(24)).astype(np.int64)
    bit_positions = np.repeat(64 * offsets[:-1], sizes) + (
        bits & np.repeat(64 * widths - 1, sizes)
    )
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(words, bit_positions >> 6, 1 << (bit_positions & 63))
    return pa.ListArray.from_arrays(offsets, words)


def _assign_components(docs: DataFrame, width: int, forest: LSHForest) -> DataFrame:
    """Return ``(row, size, keeper)`` per row; ``keeper`` is its component's smallest row key."""
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    limit_batch_size(docs.sparkSession)
    texts = docs.select(row_key(docs).alias("row"), text_or_empty(docs).alias(TEXT))
    signatures = _compute_signatures(texts, width, forest)
    nodes = signatures.filter((F.col("size") > 0) & (F.col("node") == F.col("number")))
    entries = materialize(forest.entries(nodes), "forest")

    linker = _Linker.of(texts, nodes, entries, width, forest)
    labels = linker.connect(linker.neighbours(entries), linker.no_labels())
    labels = linker.close_regions(entries, labels)

    members = materialize(
        _with_component_label(signatures.select("row", "size", "node"), labels),
        "members",
    )
    components = members.groupBy("label").agg(
        F.min("row").alias("keeper"), F.count("*").alias("n")
    )
    members = store(components.filter(F.col("n") > 1), "keepers").look_up(
        members, "label"
    )
    return members.select("row", "size", F.coalesce("keeper", "row").alias("keeper"))


def _compute_signatures(texts: DataFrame, width: int, forest: LSHForest) -> DataFrame:
    """Compute each row's signature, a unique ``number``, and a ``node`` shared by equal sets."""

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            hashes, sizes = shingle_sets(batch[TEXT], width)
            digits, sketches = forest.sign(hashes, sizes)
            row_offsets, set_bounds = np.arange(len(batch) + 1), itertools.pairwise(
                sizes_to_offsets(sizes).tolist()
            )
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "size": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(hashes[start:end])
                        for start, end in set_bounds
                    ],
                    "signature": binary_array(
                        digits.ravel(), row_offsets * digits.shape[1]
                    ),
                    "sketch": pa.ListArray.from_arrays(
                        row_offsets * sketches.shape[1], sketches.ravel()
                    ),
                }
            )

    signatures = texts.mapInArrow(
        compute_batch_signatures, _SIGNATURE_SCHEMA
    ).withColumn("number", F.monotonically_increasing_id())
    signatures = materialize(signatures, "signatures")
    digest_groups = signatures.filter(F.col("size") > 0).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("number").alias("node"), F.count("*").alias("n")
    )
    duplicate_sets = store(
        digest_groups.filter(F.col("n") > 1).drop("n"), "copied-sets"
    )
    return duplicate_sets.look_up(signatures, "digest").withColumn(
        "node", F.coalesce("node", "number")
    )


@dataclass
class _Linker:
    """Finds matching pairs among the nodes that may share a forest region with another node.

    Attributes:
        sets: The ``(node, shingles)`` rows.
        profiles: The ``(node, profile)`` rows of nodes that could have a match. A profile holds the
            set's ``size``, ``sketch``, ``parity`` and ``n_shared``, the number of its shingles that
            also occur in another node.
        proposed: The pairs ``(a, b)`` already processed by earlier calls to ``connect``.
    """

    forest: LSHForest
    sets: DataFrame
    profiles: MaterializedTable
    proposed: tuple[DataFrame, ...] = ()

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        nodes: DataFrame,
        entries: DataFrame,
        width: int,
        forest: LSHForest,
    ) -> "_Linker":
        def compute_shingles(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                hashes, sizes = shingle_sets(batch[TEXT], width)
                shingles = pa.ListArray.from_arrays(
                    sizes_to_offsets(sizes), hashes.view(np.int64)
                )
                columns = [batch["node"], shingles, parity_bitmaps(hashes, sizes)]
                yield pa.record_batch(columns, ["node", "shingles", "parity"])

        candidate_nodes = store(entries.select("node").distinct(), "listed")
        candidate_nodes = candidate_nodes.look_up(
            nodes.select("node", "row", "size", "sketch"), "node", "left_semi"
        )
        candidate_nodes = store(candidate_nodes, "listed")
        node_texts = (
            texts.join(candidate_nodes.side, "row")
            .groupBy("node")
            .agg(F.first(TEXT).alias(TEXT))
        )
        sets = materialize(node_texts.mapInArrow(compute_shingles, _SET_SCHEMA), "sets")

        unshared_counts = (
            sets.select("node", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("n_holders"), F.min("node").alias("node"))
            .filter(F.col("n_holders") == 1)
            .groupBy("node")
            .agg(F.count("*").alias("n_private"))
        )
        profiles = (
            candidate_nodes.rows.join(sets.select("node", "parity"), "node")
            .join(unshared_counts, "node", "left")
            .withColumn("n_shared", F.col("size") - F.zeroifnull("n_private"))
            .filter(100 * F.col("n_shared") >= forest.min_percent * F.col("size"))
            .select(
                "node",
                F.struct("size", "n_shared", "sketch", "parity").alias("profile"),
            )
        )
        return cls(forest, sets.drop("parity"), store(profiles, "profiles"))

    def no_labels(self) -> MaterializedTable:
        return MaterializedTable(
            self.sets.select("node", F.col("node").alias("label")).limit(0), 0
        )

    def neighbours(self, entries: DataFrame) -> DataFrame:
        """Return the candidate pairs among neighbouring nodes in the trees."""
        pairs = entries.select("node", F.explode("neighbours").alias("other"))
        pairs = pairs.distinct().join(self.profiles.rows, "node")
        return self._candidates(
            pairs.join(self.profiles.rows.toDF("other", "theirs"), "other")
        )

    def close_regions(
        self, entries: DataFrame, labels: MaterializedTable
    ) -> MaterializedTable:
        """Return the labels updated with matches in open regions that the neighbour scan missed."""
        members = (
            entries.filter("is_open")
            .select("region", "node")
            .join(self.profiles.rows, "node")
        )
        members = self._mixed(
            materialize(_with_component_label(members, labels), "open-regions")
        )
        min_total_size = F.col("profile.size") + F.col("least_size")
        probes = members.filter(
            self._is_enough(F.col("profile.n_shared"), min_total_size)
        )

        # A node's hash gives its approximate rank in the region, and so the iteration that samples it.
        sample_rank = (
            F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2**40 * F.col("n_members")
        )
        n_compared = 0
        while True:
            probes = _with_component_label(
                _with_component_label(probes, labels), labels, "largest", "inside"
            )
            is_unresolved = (F.col("label") != F.col("inside")) & (
                F.col("n_members") > n_compared
            )
            unresolved = store(probes.filter(is_unresolved), "outsiders")
            if not unresolved.n_rows:
                return labels

            probes = unresolved.rows
            sample_size = max(_FIRST_MEETINGS, _CANDIDATE_GROWTH_FACTOR * n_compared)
            sampled = members.filter(
                (sample_rank >= n_compared) & (sample_rank < sample_size)
            )
            sampled = sampled.select("region", "node", "profile").toDF(
                "region", "other", "theirs"
            )
            probes_with_fanout = probes.withColumn(
                "n_others", F.least("n_members", F.lit(sample_size))
            )
            pairs = plan_many_to_many_join(
                probes_with_fanout, "region", "n_others"
            ).join(
                probes, _with_component_label(sampled, labels, "other", "other_label")
            )
            cross_component_pairs = pairs.filter(F.col("label") != F.col("other_label"))
            labels = self.connect(self._candidates(cross_component_pairs), labels)
            n_compared = sample_size

    def _mixed(self, members: DataFrame) -> DataFrame:
        """Return the members of multi-component regions, with the ``largest`` component's label."""
        multi_component_regions = (
            members.groupBy("region", "label")
            .agg(F.count("*").alias("n"), F.min("profile.size").alias("size"))
            .groupBy("region")
            .agg(
                F.max(F.struct("n", "label")).alias("largest"),
                F.sum("n").alias("n_members"),
                F.min("size").alias("least_size"),
            )
            .filter(F.col("largest.n") < F.col("n_members"))
            .withColumn("largest", F.col("largest.label"))
        )
        return store(multi_component_regions, "mixed-regions").look_up(
            members, "region", "inner"
        )

    def connect(
        self, candidates: DataFrame, labels: MaterializedTable
    ) -> MaterializedTable:
        """Merge the components of matching candidates and return the new ``(node, label)`` rows."""
        for processed_pairs in self.proposed:
            candidates = candidates.join(processed_pairs, ["a", "b"], "left_anti")
        pending = self._apart(candidates, labels)
        self.proposed += (pending.rows.select("a", "b"),)

        for quota in _ROUND_QUOTAS:
            if pending.n_rows <= self.profiles.n_rows:
                break
            component_pairs = pending.rows.withColumn(
                "label", F.explode(F.array("label_a", "label_b"))
            )
            closest_pairs = top_k(
                component_pairs, ["label"], ["distance", "a", "b"], quota, "rank"
            )
            to_verify = store(closest_pairs.select("a", "b").distinct(), "due")
            labels = label_components(self._confirmed(to_verify).union(labels.rows))
            pending = self._apart(
                pending.rows.join(to_verify.side, ["a", "b"], "left_anti"), labels
            )
        if not pending.n_rows:
            return labels
        return label_components(self._confirmed(pending).union(labels.rows))

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Return distinct ``(a, b, distance)`` rows for the pairs that pass the profile filters."""
        left, right = F.col("profile"), F.col("theirs")
        total_size = left["size"] + right["size"]
        distance = self.forest.distance(left["sketch"], right["sketch"])
        parity_distance = _parity_hamming_distance(left["parity"], right["parity"])
        is_candidate = (
            self._is_enough(F.least(left["n_shared"], right["n_shared"]), total_size)
            & (distance <= self.forest.max_distance)
            & self._is_enough((total_size - parity_distance) / 2, total_size)
        )
        endpoints = F.least("node", "other").alias("a"), F.greatest(
            "node", "other"
        ).alias("b")
        return (
            pairs.filter(is_candidate)
            .select(*endpoints, distance.alias("distance"))
            .distinct()
        )

    def _apart(self, pairs: DataFrame, labels: MaterializedTable) -> MaterializedTable:
        labelled = _with_component_label(
            _with_component_label(pairs, labels, "a", "label_a"), labels, "b", "label_b"
        )
        return store(labelled.filter(F.col("label_a") != F.col("label_b")), "pending")

    def _confirmed(self, pairs: MaterializedTable) -> DataFrame:
        """Return the pairs ``(a, b)`` whose full shingle sets meet the Jaccard threshold."""
        joined = pairs.rows.select("a", "b")
        for endpoint, join_key in zip("ab", plan_join_keys(joined, "a", "b")):
            endpoint_nodes = MaterializedTable(
                pairs.rows.select(endpoint), pairs.n_rows
            ).side
            sets = self.sets.toDF(endpoint, f"of_{endpoint}").join(
                endpoint_nodes, endpoint, "left_semi"
            )
            joined = join_key.join(joined, sets.hint("merge"), "inner")
        overlap = F.size(F.array_intersect("of_a", "of_b"))
        total_size = F.size("of_a") + F.size("of_b")
        return joined.filter(self._is_enough(overlap.cast("long"), total_size)).select(
            "a", "b"
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        min_percent = self.forest.min_percent
        return (100 + min_percent) * overlap >= min_percent * total_size.cast("long")


def _parity_hamming_distance(parity: Column, other: Column) -> Column:
    """Return the Hamming distance of two parity bitmaps, or 0 if one is more than twice as wide."""
    width = F.least(F.size(parity), F.size(other))

    def add_word_distance(acc: Column, index: Column) -> Column:
        left_word, right_word = (
            words[index].bitwiseXOR(F.zeroifnull(F.get(words, index + width)))
            for words in (parity, other)
        )
        return acc + F.bit_count(left_word.bitwiseXOR(right_word))

    distance = F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), add_word_distance)
    return F.when(F.size(parity) + F.size(other) <= 3 * width, distance).otherwise(0)


def _with_component_label(
    df: DataFrame, labels: MaterializedTable, node: str = "node", label: str = "label"
) -> DataFrame:
    """Set column ``label`` to the component label of ``node``. Isolated nodes use their own id."""
    if not labels.n_rows:
        return df.withColumn(label, F.col(node))
    joined = MaterializedTable(labels.rows.toDF(node, "found"), labels.n_rows).look_up(
        df, node
    )
    return joined.withColumn(label, F.coalesce("found", node)).drop("found")

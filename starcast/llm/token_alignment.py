"""Token alignment between two tokenizers, for cross-tokenizer model distillation.

Both tokenizers encode each text in full. An *anchor* is a verified common byte offset at which both
start a token with a space. Anchors split a document into windows of token ids, usually one word
each, that can be aligned independently. Because words repeat, each window's alignment is computed
once per slice of texts and memoized by its two id sequences.

Within a window, the token boundaries shared by both tokenizers split the ids into *groups*, and two
tokens with overlapping byte ranges form a *link*.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.documents import ID, TEXT, valid_utf8_text
from starcast.llm.stored import broadcast_max_rows
from starcast.llm.text_arrays import (
    SLICE_BYTES,
    Batches,
    binary_array,
    limit_batch_size,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    split_batches,
    utf8_bytes,
)
from starcast.llm.vocabularies import (
    Vocabulary,
    distribute_vocabulary,
    with_leading_space,
)
from starcast.sources.scratch import materialize

# Two tokenizations plus their alignment use several times the memory of a single tokenization.
_SLICE_BYTES = SLICE_BYTES // 2

_ALIGNMENT_SCHEMA = (
    f"{ID} LONG, n_a LONG, n_b LONG, n_groups LONG, n_links LONG, groups STRING, "
    "links ARRAY<STRUCT<a_id: INT, b_id: INT, n: INT>>"
)


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align two tokenizations of each document, without a shuffle.

    Returns ``(doc_id, n_a, n_b, n_groups, n_links, groups, links)`` for every row. The files are
    passed to ``distribute_vocabulary``. ``groups`` lists all ids of both tokenizers in order, as in
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds the sorted, distinct ``(a_id, b_id)`` pairs, each with
    its link count ``n``.

    A text has no tokens if it is null or empty, or if it does not round-trip exactly through both
    tokenizers. Even a very long text is aligned in a single task. Rows are aligned independently,
    so null ids and duplicates are preserved. Empty input gives empty output, and other columns are
    ignored.
    """
    limit_batch_size(docs.sparkSession)
    loaders = [
        distribute_vocabulary(docs.sparkSession, file) for file in (a_file, b_file)
    ]

    def align_batches(batches: Batches) -> Batches:
        aligner = None
        for batch in split_batches(batches, _SLICE_BYTES):
            aligner = aligner or _Aligner(*(loader() for loader in loaders))
            yield pa.record_batch({ID: batch[ID], **aligner.align(batch[TEXT])})

    texts = docs.select(
        docs[ID].cast("long").alias(ID), valid_utf8_text(docs).alias(TEXT)
    )
    return texts.mapInArrow(align_batches, _ALIGNMENT_SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """Return ``(a_id, b_id, n_documents, is_best)`` for each id pair linked by ``align_tokens``.

    ``is_best`` flags the pairs with the highest document count for each ``a_id``, including ties.
    These pairs form the mapping from one vocabulary to the other.
    """
    counts = aligned.select(F.inline("links")).groupBy("a_id", "b_id").count()
    # Each window partition is bounded by the size of the other vocabulary.
    is_best = F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", is_best).withColumnRenamed(
        "count", "n_documents"
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with scores of how frequent those links are across all rows.

    ``n_best`` counts the row's links that ``count_links`` flags as best, and ``count_sum`` sums
    ``n_documents`` over all of its links. Both are 0 for a row without tokens.

    The most frequent id pairs are broadcast, up to the broadcast row limit. Only links of the
    remaining pairs are shuffled, and since those pairs are rare, that join has no hot keys.
    """
    stored = materialize(
        aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned"
    )
    pair = (F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias("pair")
    counts = materialize(
        count_links(stored).select(pair, "n_documents", "is_best"), "link-counts"
    )
    threshold = _find_broadcast_threshold(counts)
    is_frequent = F.col("n_documents") >= threshold

    metrics = {
        "n_best": F.col("n") * F.col("is_best").cast("long"),
        "count_sum": F.col("n") * F.col("n_documents"),
    }
    links = stored.select("_row", F.inline("links")).select("_row", pair, "n")
    links = links.join(F.broadcast(counts.filter(is_frequent)), "pair", "left")
    if threshold > 1:
        rare_links = links.filter(F.col("n_documents").isNull()).select(
            "pair", "_row", "n"
        )
        links = links.unionByName(rare_links.join(counts.filter(~is_frequent), "pair"))
    scores = links.groupBy("_row").agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    scored = stored.drop("links").join(scores, "_row", "left").drop("_row")
    return scored.fillna(0, list(metrics))


def _find_broadcast_threshold(counts: DataFrame) -> int:
    """Return the lowest power-of-two ``n_documents`` cutoff that fits the broadcast row limit."""
    histogram = (
        counts.groupBy(F.length(F.bin("n_documents")).alias("bits")).count().collect()
    )
    row_budget = broadcast_max_rows(counts.sparkSession)
    for bits, n_pairs in sorted(histogram, reverse=True):
        row_budget -= n_pairs
        if row_budget < 0:
            return 2**bits
    return 1


class _Tokens(NamedTuple):
    """Flattened token ids, the token count per segment, and each token's end offset in bytes."""

    ids: np.ndarray
    sizes: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: Vocabulary, ids: np.ndarray, sizes: np.ndarray
    ) -> "_Tokens":
        return cls(ids, sizes, np.cumsum(vocabulary.lengths[ids]))


class _Alignments(NamedTuple):
    """Serialized groups, group and link counts, and packed id pairs for each distinct window."""

    groups: pa.Array
    n_groups: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray


class _Aligner:
    """Aligns slices of texts, processing each slice as a single byte stream."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self._vocabularies = a, b
        token_ids = range(max(len(a.lengths), len(b.lengths)))
        self._notation = pa.array(
            [f"{n}{sep}" for n, sep in itertools.product(token_ids, ",|;")]
        )

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        a, b = self._tokenized(texts)
        a_bounds, b_bounds = self._anchors(a, b)
        window_ids, alignments = self._memoised(a, a_bounds, b, b_bounds)
        doc_bounds = np.searchsorted(a_bounds, sizes_to_offsets(a.sizes))

        serialized, offsets = utf8_bytes(alignments.groups.take(window_ids))
        groups = binary_array(serialized, offsets[doc_bounds]).view(pa.string())
        links_per_window = alignments.n_links[window_ids]
        n_links = np.diff(sizes_to_offsets(links_per_window)[doc_bounds])
        pair_idx = concat_ranges(
            sizes_to_offsets(alignments.n_links)[window_ids], links_per_window
        )
        return {
            "n_a": a.sizes,
            "n_b": b.sizes,
            "n_groups": np.diff(
                sizes_to_offsets(alignments.n_groups[window_ids])[doc_bounds]
            ),
            "n_links": n_links,
            "groups": pc.ascii_rtrim(groups, ";"),
            "links": _count_pairs_per_segment(alignments.pairs, pair_idx, n_links),
        }

    def _tokenized(self, texts: pa.Array) -> list[_Tokens]:
        """Encode texts with both tokenizers. A text that fails either round trip gets no tokens."""
        encoded = [vocabulary.encode(texts) for vocabulary in self._vocabularies]
        expected = with_leading_space(texts).cast(pa.binary())
        is_valid = pc.greater(pc.binary_length(texts), 0)
        for vocabulary, tokens in zip(self._vocabularies, encoded):
            is_valid = pc.and_(is_valid, pc.equal(vocabulary.spell(*tokens), expected))
        is_valid = is_valid.to_numpy(zero_copy_only=False)
        return [
            _Tokens.of(vocabulary, ids[np.repeat(is_valid, sizes)], sizes * is_valid)
            for vocabulary, (ids, sizes) in zip(self._vocabularies, encoded)
        ]

    def _anchors(self, *sides: _Tokens) -> list[np.ndarray]:
        """Return each side's window boundaries as token indices. Every text starts a new window."""
        n_starts = np.zeros(sides[0].ends[-1:].sum(), np.int8)
        candidates = []
        for vocabulary, side in zip(self._vocabularies, sides):
            idx = np.flatnonzero(vocabulary.opens_word[side.ids])
            offsets = np.append(0, side.ends)[idx]
            n_starts[offsets] += 1
            candidates.append((idx, offsets, len(side.ids)))
        return [
            np.append(idx[n_starts[offsets] == 2], end)
            for idx, offsets, end in candidates
        ]

    def _memoised(
        self, a: _Tokens, a_bounds: np.ndarray, b: _Tokens, b_bounds: np.ndarray
    ) -> tuple[np.ndarray, _Alignments]:
        """Deduplicate windows, returning each one's dictionary index and the unique alignments."""
        sides = (a.ids, a_bounds), (b.ids, b_bounds)
        separator = b"\xff" * a.ids.itemsize
        keys = pc.binary_join_element_wise(
            *(binary_array(*side) for side in sides), separator
        )
        encoded_keys = keys.dictionary_encode()
        window_ids = encoded_keys.indices.to_numpy()
        unique_idx = np.zeros(len(encoded_keys.dictionary), np.int64)
        unique_idx[window_ids] = np.arange(len(window_ids))

        distinct = []
        for vocab, (ids, bounds) in zip(self._vocabularies, sides):
            sizes = np.diff(bounds)[unique_idx]
            distinct.append(
                _Tokens.of(vocab, ids[concat_ranges(bounds[unique_idx], sizes)], sizes)
            )
        return window_ids, self._aligned(*distinct)

    def _aligned(self, a: _Tokens, b: _Tokens) -> _Alignments:
        """Align windows. Each offset where either side ends a token yields exactly one link."""
        end_flags = np.zeros(a.ends[-1:].sum() + 1, np.int8)
        end_flags[a.ends] += 1
        end_flags[b.ends] += 2
        link_flags = end_flags[end_flags > 0]
        a_idx, b_idx = (
            sizes_to_offsets(link_flags & side_bit > 0)[:-1] for side_bit in (1, 2)
        )
        pairs = a.ids[a_idx].astype(np.int64) << 32 | b.ids[b_idx]

        # Serialize each group as its A ids and then its B ids, each followed by a separator.
        a_ends_group = end_flags[a.ends] == 3
        b_ends_group = end_flags[b.ends] == 3
        a_groups = sizes_to_offsets(a_ends_group)
        b_groups = sizes_to_offsets(b_ends_group)
        n_b_before = np.append(0, np.flatnonzero(b_ends_group) + 1)[a_groups[:-1]]
        n_a_before = (np.flatnonzero(a_ends_group) + 1)[b_groups[:-1]]
        notation_idx = np.empty(len(a.ids) + len(b.ids), np.int64)
        notation_idx[np.arange(len(a.ids)) + n_b_before] = 3 * a.ids + a_ends_group
        notation_idx[np.arange(len(b.ids)) + n_a_before] = 3 * b.ids + 2 * b_ends_group
        serialized, offsets = utf8_bytes(self._notation.take(notation_idx))

        n_tokens = a.sizes + b.sizes
        n_groups = np.diff(a_groups[sizes_to_offsets(a.sizes)])
        groups = binary_array(serialized, offsets[sizes_to_offsets(n_tokens)])
        return _Alignments(groups, n_groups, n_tokens - n_groups, pairs)


def _count_pairs_per_segment(
    pairs: np.ndarray, indices: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Return the distinct pairs and their counts for each segment of ``pairs[indices]``."""
    encoded = pa.array(pairs).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    segment_keys = np.repeat(np.arange(len(sizes)) << 32, sizes)
    keys = np.sort(segment_keys | ranks[encoded.indices.to_numpy()][indices])
    starts = run_starts(keys)
    keys, counts = keys[starts], np.diff(starts, append=len(keys))
    packed_pairs = distinct[keys.astype(np.uint32)]
    columns = [
        values.astype(np.int32) for values in (packed_pairs >> 32, packed_pairs, counts)
    ]
    offsets = np.searchsorted(keys, np.arange(len(sizes) + 1) << 32)
    links = pa.StructArray.from_arrays(columns, ["a_id", "b_id", "n"])
    return pa.ListArray.from_arrays(offsets, links)

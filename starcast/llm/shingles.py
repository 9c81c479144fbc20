"""Word shingle sets, and a prefilter for documents that cannot have a near-duplicate."""

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.text_arrays import (
    Batches,
    binary_array,
    distinct_per_segment,
    limit_batch_size,
    mix_hashes,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    split_batches,
    split_words,
    utf8_bytes,
)

# Input text bytes per fragment (hash range). A task needs about five times this much memory.
_BYTES_PER_FRAGMENT = 12 << 20

# Above this many fragments, each task reads several in sequence from Spark's spillable sorter.
_MAX_TASKS = 20_000

# Compact a fragment's buffered data once it exceeds this size, so duplicates do not accumulate.
_COMPACTION_BYTES = 32 << 20

# Shuffle data is packed into binary arrays, with one row per fragment.
_SHINGLE_SCHEMA = "fragment INT, marks BINARY, owners BINARY, tallies BINARY"
_COUNTS_SCHEMA = "fragment INT, tallies BINARY"
_COUNTS_DTYPE = np.dtype(
    [("id", "<i8"), ("n_rows", "<i4"), ("n_shingles", "<i4"), ("n_private", "<i4")]
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in a flat array, and their counts."""
    vocabulary, word_ids, n_words = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that one with fewer than ``width`` words still yields a single shingle.
    offsets = sizes_to_offsets(n_words + width - 1)
    starts, end = offsets[:-1], offsets[-1]
    padded = np.zeros(end + width, np.uint64)
    padded[concat_ranges(starts, n_words)] = word_hashes[word_ids]
    hashes = padded[:end]
    for shift in range(1, width):
        hashes = mix_hashes(hashes) + padded[shift : end + shift]

    sizes = np.maximum(n_words - width + 1, n_words > 0)
    return distinct_per_segment(hashes[concat_ranges(starts, sizes)], sizes)


def compute_lsh_keys(texts: pa.Array, n_keys: int) -> np.ndarray:
    """Return ``n_keys`` MinHash LSH keys per text.

    Two texts share each key with probability equal to their Jaccard similarity squared.
    """
    hashes, sizes = shingle_sets(texts, width=3)
    keys = np.zeros((len(texts), n_keys), np.uint64)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    for hash_index in range(2 * n_keys):
        hashes = mix_hashes(hashes)
        keys[sizes > 0, hash_index // 2] += np.minimum.reduceat(hashes, starts)
    return keys.view(np.int64)


def assign_fragments(hashes: np.ndarray, n_fragments: int) -> np.ndarray:
    """Split the hash space into equal ranges (fragments) and return each hash's fragment index."""
    fragments = (hashes >> np.uint64(32)) * np.uint64(n_fragments) >> np.uint64(32)
    return fragments.astype(np.min_scalar_type(n_fragments))


def count_exclusive_shingles(
    texts: DataFrame, width: int, fold_bytes: int = _COMPACTION_BYTES
) -> DataFrame:
    """Return ``(id, n_rows, n_shingles, n_private)`` for each id in the ``(id, text)`` input.

    ``n_private`` counts exclusive shingles, which occur in no other row. Each fragment of the hash
    space is counted independently, using the low 32 bits of each hash as a fingerprint. Colliding
    fingerprints are treated as shared, so ``n_private`` is a lower bound. Counts for rows with the
    same id are summed and capped at 2 ** 31 - 1.
    """
    limit_batch_size(texts.sparkSession)
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_fragments = max(parallelism, math.ceil(n_bytes / _BYTES_PER_FRAGMENT))

    def emit_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            yield from _partition_shingles(
                batch["id"].to_numpy(), batch["text"], width, n_fragments
            )

    def repartition_by_fragment(df: DataFrame) -> DataFrame:
        n_tasks = min(n_fragments, _MAX_TASKS)
        partitioned_df = df.repartitionById(n_tasks, F.col("fragment") % n_tasks)
        return (
            partitioned_df.sortWithinPartitions("fragment")
            if n_tasks < n_fragments
            else partitioned_df
        )

    return (
        texts.select("id", "text")
        .mapInArrow(emit_shingles, _SHINGLE_SCHEMA)
        .transform(repartition_by_fragment)
        .mapInArrow(
            lambda batches: _count_exclusive_per_fragment(
                batches, n_fragments, fold_bytes
            ),
            _COUNTS_SCHEMA,
        )
        .transform(repartition_by_fragment)
        .mapInArrow(
            lambda batches: _merge_counts(batches, fold_bytes),
            ", ".join(f"{name} LONG" for name in _COUNTS_DTYPE.names),
        )
    )


def _partition_shingles(
    ids: np.ndarray, texts: pa.Array, width: int, n_fragments: int
) -> list[pa.RecordBatch]:
    hashes, sizes = shingle_sets(texts, width)
    hashes, owners = _keep_two_occurrences(hashes, np.repeat(ids, sizes))
    shingles_table = _pack_by_fragment(
        assign_fragments(hashes, n_fragments),
        marks=hashes.astype(np.uint32),
        owners=owners,
    )
    counts_table = _partition_counts_by_id(
        _sum_counts_by_id(_build_counts(ids, n_rows=1, n_shingles=sizes)), n_fragments
    )
    return pa.concat_tables(
        [shingles_table, counts_table], promote_options="default"
    ).to_batches()


def _keep_two_occurrences(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most two occurrences of each shingle, which is enough to detect that it is shared."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    keep_mask = np.ones(len(shingles), bool)
    keep_mask[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = False
    return shingles[keep_mask], owners[keep_mask]


def _pack_by_fragment(fragments: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack columns into one row per fragment, preserving order so that equal ids compress well."""
    order = np.argsort(fragments, kind="stable")
    starts = run_starts(fragments[order])
    offsets = np.append(starts, len(order))
    packed_columns = {
        name: binary_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.table(
        {"fragment": fragments[order[starts]].astype(np.int32), **packed_columns}
    )


def _build_counts(ids: np.ndarray, **counts: np.ndarray | int) -> np.ndarray:
    records = np.zeros(len(ids), _COUNTS_DTYPE)
    for name, values in {"id": ids, **counts}.items():
        records[name] = values
    return records


def _sum_counts_by_id(tallies: np.ndarray) -> np.ndarray:
    ids, group_indices = np.unique(tallies["id"], return_inverse=True)
    sums = {
        name: np.bincount(group_indices, tallies[name])
        for name in _COUNTS_DTYPE.names[1:]
    }
    return _build_counts(
        ids, **{name: np.minimum(total, 2**31 - 1) for name, total in sums.items()}
    )


def _partition_counts_by_id(tallies: np.ndarray, n_fragments: int) -> pa.Table:
    fragments = assign_fragments(
        mix_hashes(tallies["id"].astype(np.uint64)), n_fragments
    )
    return _pack_by_fragment(fragments, tallies=tallies)


def _read_fragments(
    batches: Batches, fold: Callable[..., tuple], fold_bytes: int, **dtypes: np.dtype
) -> Iterator[list[np.ndarray]]:
    """Yield the named columns of each fragment, compacting large buffers with ``fold``."""

    def slice_by_fragment() -> Batches:
        for batch in batches:
            offsets = [*run_starts(batch["fragment"].to_numpy()).tolist(), len(batch)]
            yield from (batch[start:end] for start, end in itertools.pairwise(offsets))

    for _, chunks in itertools.groupby(
        slice_by_fragment(), lambda chunk: chunk["fragment"][0].as_py()
    ):
        buffers = [bytearray() for _ in dtypes]
        limit = fold_bytes
        for chunk in chunks:
            for buffer, name in zip(buffers, dtypes):
                buffer.extend(utf8_bytes(chunk[name].drop_null())[0])
            if sum(map(len, buffers)) > limit:
                compacted = fold(*map(np.frombuffer, buffers, dtypes.values()))
                buffers = [bytearray(values.tobytes()) for values in compacted]
                limit = max(fold_bytes, 2 * sum(map(len, buffers)))
        yield list(map(np.frombuffer, buffers, dtypes.values()))


def _count_exclusive_per_fragment(
    batches: Batches, n_fragments: int, fold_bytes: int
) -> Batches:
    """Count exclusive shingles per id in each fragment, and forward the row and shingle counts."""

    def compact(
        fingerprints: np.ndarray, owners: np.ndarray, row_counts: np.ndarray
    ) -> tuple:
        return *_keep_two_occurrences(fingerprints, owners), _sum_counts_by_id(
            row_counts
        )

    dtypes = {
        "marks": np.dtype(np.uint32),
        "owners": np.dtype(np.int64),
        "tallies": _COUNTS_DTYPE,
    }
    for fingerprints, owners, row_counts in _read_fragments(
        batches, compact, fold_bytes, **dtypes
    ):
        # Pack each fingerprint's index into the low 32 bits, as a plain sort is faster than argsort.
        entries = fingerprints.astype(np.uint64) << np.uint64(32)
        entries |= np.arange(len(entries), dtype=np.uint32)
        entries.sort()
        is_boundary = np.ones(len(entries) + 1, bool)
        is_boundary[1:-1] = (entries[1:] ^ entries[:-1]) >= 2**32
        exclusive_indices = entries[is_boundary[:-1] & is_boundary[1:]].astype(
            np.uint32
        )
        ids, n_exclusive = np.unique(owners[exclusive_indices], return_counts=True)
        counts = np.concatenate(
            [_sum_counts_by_id(row_counts), _build_counts(ids, n_private=n_exclusive)]
        )
        yield from _partition_counts_by_id(counts, n_fragments).to_batches()


def _merge_counts(batches: Batches, fold_bytes: int) -> Batches:
    for (counts,) in _read_fragments(
        batches,
        lambda rows: (_sum_counts_by_id(rows),),
        fold_bytes,
        tallies=_COUNTS_DTYPE,
    ):
        sums = _sum_counts_by_id(counts)
        yield pa.record_batch(
            {name: sums[name].astype(np.int64) for name in _COUNTS_DTYPE.names}
        )

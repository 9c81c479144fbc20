"""Exact deduplication using a tree merge of sorted runs of digests.

Each source partition sorts its text digests into runs. In every round, ``fan_in`` sibling
partitions exchange and merge their runs, retaining one record per text with its smallest id and
its count. The siblings also range-partition their digests, so each range is reduced by its own
binomial tree and a merge at the root is no larger than one at the leaves. A text takes one record
per run, however many duplicates it has.

To guard against hash collisions, every merge also requires the length and a secondary hash to
match, and a final pass compares the texts of each group byte by byte.
"""

import heapq
import itertools
import math
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import (
    ID,
    deduplicate_groups,
    plain_id,
    row_key,
    text_or_empty,
)
from starcast.llm.stored import MaterializedTable, store
from starcast.llm.text_arrays import Batches
from starcast.settings import shuffle_partitions

_FINGERPRINT_COLUMNS = ["digest", "length", "check"]

# A record holds a fingerprint, the smallest id that has it, that row's position, and a count.
_RECORD_FIELDS = [*_FINGERPRINT_COLUMNS, "keep_id", "keep_place", "group_size"]
_RECORD_FORMAT = "<32s5q"
_SORTED_RUN_SCHEMA = "source LONG, digest_range LONG, run BINARY"

# Source partitions consist of blocks of consecutive rows. A merge reads about one partition's worth.
_ROWS_PER_SOURCE = 250_000
_BLOCK_BITS = 12

# On a fingerprint collision, retry with the next seed.
_SEEDS = range(3)

Record = tuple[bytes, int, int, int, int, int]


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, compare_texts: bool = True
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
    In each group, the row with the smallest id is marked ``kept``. ``compare_texts=False`` skips the
    second pass over the texts and relies only on SHA-256, the length and the secondary hash.

    Null texts are treated as empty, and null ids sort last. Repeated rows are each counted and
    returned, and exactly one row per group is kept, even if several share its smallest id. Long
    texts are not truncated, and an empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, fan_in, compare_texts).select(
        plain_id(F.col("row.id")).alias(ID),
        plain_id(F.col("keep_id")).alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, compare_texts: bool = True
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``find_exact_duplicates`` group."""
    return deduplicate_groups(
        docs,
        _assign_duplicate_groups(docs, fan_in, compare_texts).filter("group_size > 1"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, fan_in: int, compare_texts: bool
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    texts = docs.select(row_key(docs).alias("row"), text_or_empty(docs).alias("text"))
    for seed in _SEEDS:
        position = F.monotonically_increasing_id().alias("place")
        normalised = texts.select(
            "row", position, _normalise_whitespace(F.col("text")).alias("text")
        )
        fingerprints = normalised.select(
            "row", "place", _fingerprint(F.col("text"), seed).alias("print")
        )
        fingerprints = store(fingerprints, "fingerprints")
        groups = store(_tree_merge_fingerprints(fingerprints, fan_in), "copies")
        if not compare_texts or _verify_no_collisions(texts, fingerprints.rows, groups):
            break
    else:
        raise RuntimeError(
            "the documents change from one reading to the next; store them first"
        )
    return groups.look_up(fingerprints.rows, "print").select(
        "row",
        "print.digest",
        F.coalesce("keep_id", "row.id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_place", "place") == F.col("place")).alias("kept"),
    )


def _normalise_whitespace(text: Column) -> Column:
    # A single space is already normalised, and skipping it saves one replacement per word.
    return F.regexp_replace(text, r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")


def _fingerprint(text: Column, seed: int) -> Column:
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("length"),
        F.xxhash64(F.lit(seed), text).alias("check"),
    )


def _tree_merge_fingerprints(fingerprints: MaterializedTable, fan_in: int) -> DataFrame:
    """Return the fully merged record of each fingerprint that occurs in more than one row."""
    n_partitions = shuffle_partitions(fingerprints.rows.sparkSession)
    n_sources = max(n_partitions, math.ceil(fingerprints.n_rows / _ROWS_PER_SOURCE))
    source = F.pmod(F.xxhash64(F.shiftright("place", _BLOCK_BITS)), F.lit(n_sources))

    def sort_leaves(batches: Batches) -> Batches:
        for batch in batches:
            rows = sorted(zip(*batch.to_pydict().values()))
            for source, records in itertools.groupby(rows, lambda row: row[0]):
                run = _reduce_by_fingerprint((*row[1:], 1) for row in records)
                yield from _partition_run(run, source // fan_in, fan_in).to_batches()

    def merge_round(runs: DataFrame, n_ranges: int) -> DataFrame:
        def merge_and_partition(
            key: tuple[pa.Scalar, ...], siblings: pa.Table
        ) -> pa.Table:
            return _partition_run(
                _merge_sorted_runs(siblings), key[0].as_py() // fan_in, n_ranges
            )

        return runs.groupBy("source", "digest_range").applyInArrow(
            merge_and_partition, _SORTED_RUN_SCHEMA
        )

    leaves = fingerprints.rows.select(
        source.alias("source"), "print.*", "row.id", "place"
    )
    runs, n_ranges = leaves.mapInArrow(sort_leaves, _SORTED_RUN_SCHEMA), fan_in
    while n_ranges < n_sources:
        n_ranges *= fan_in
        runs = merge_round(runs, n_ranges)

    schema = ", ".join(
        ["digest BINARY", *(f"`{name}` LONG" for name in _RECORD_FIELDS[1:])]
    )
    roots = runs.groupBy("digest_range").applyInArrow(
        _collect_duplicate_records, schema
    )
    return roots.select(
        F.struct(*_FINGERPRINT_COLUMNS).alias("print"),
        *_RECORD_FIELDS[len(_FINGERPRINT_COLUMNS) :],
    )


def _merge_sorted_runs(siblings: pa.Table) -> Iterator[Record]:
    runs = (
        struct.iter_unpack(_RECORD_FORMAT, run.as_buffer()) for run in siblings["run"]
    )
    return _reduce_by_fingerprint(heapq.merge(*runs))


def _reduce_by_fingerprint(records: Iterable[Record]) -> Iterator[Record]:
    """Yield the first record for each fingerprint, with the total count. Input must be sorted."""
    for _, group in itertools.groupby(
        records, lambda record: record[: len(_FINGERPRINT_COLUMNS)]
    ):
        *first, count = next(group)
        yield (*first, count + sum(record[-1] for record in group))


def _partition_run(run: Iterable[Record], parent: int, n_ranges: int) -> pa.Table:
    """Split a sorted run at the boundaries of the next round's digest ranges."""

    def get_digest_range(record: Record) -> int:
        return int.from_bytes(record[0][:8], "big") * n_ranges >> 64

    runs_by_range = {
        range_id: b"".join(struct.pack(_RECORD_FORMAT, *record) for record in records)
        for range_id, records in itertools.groupby(run, get_digest_range)
    }
    return pa.table(
        {
            "source": [parent] * len(runs_by_range),
            "digest_range": list(runs_by_range),
            "run": list(runs_by_range.values()),
        }
    )


def _collect_duplicate_records(siblings: pa.Table) -> pa.Table:
    schema = pa.schema(
        [("digest", pa.binary()), *((name, pa.int64()) for name in _RECORD_FIELDS[1:])]
    )
    records = [
        dict(zip(_RECORD_FIELDS, record))
        for record in _merge_sorted_runs(siblings)
        if record[-1] > 1
    ]
    return pa.Table.from_pylist(records, schema)


def _verify_no_collisions(
    texts: DataFrame, fingerprints: DataFrame, groups: MaterializedTable
) -> bool:
    """Check that each group has one distinct text. Duplicates are combined before the shuffle."""
    if not groups.n_rows:
        return True
    members = store(
        groups.look_up(fingerprints, "print", "left_semi").select("row"), "members"
    )
    duplicates = texts.join(members.side, "row", "left_semi")
    return (
        duplicates.select(_normalise_whitespace(F.col("text"))).distinct().count()
        == groups.n_rows
    )

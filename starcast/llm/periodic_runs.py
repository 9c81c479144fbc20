"""Detect and collapse consecutive repetitions of word sequences in text.

A *run* is a maximal periodic span of words, identified by its smallest period. Periods are searched
by octave: 1, 2 to 3, 4 to 7 and so on. For each octave, a document is split into overlapping tiles,
with boundaries spaced so that every run in the octave crosses at least one. At each boundary, two
Z-functions measure how far each period extends to the right and to the left (Main and Lorentz,
1984). Tiles are processed independently, so they emit fragments of runs. These are shuffled by
document and period, and overlapping fragments are merged.

Complexity is O(n log n) in a document's word count, regardless of how repetitive it is. Words are
split on ASCII whitespace and compared exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.documents import (
    ID,
    TEXT,
    concat_excluding,
    plain_id,
    row_key,
    valid_utf8_text,
    text_or_empty,
    apply_findings,
)
from starcast.llm.stored import MaterializedTable
from starcast.llm.text_arrays import (
    Batches,
    binary_array,
    limit_batch_size,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
    split_words,
    utf8_bytes,
)
from starcast.sources.scratch import materialize

_ROW_KEY_SCHEMA = "row STRUCT<id: LONG, text_hash: LONG>"

# A tile covers periods in [shortest, 2 * shortest) and boundaries in [first, end). Its ``words``
# start at ``origin``. ``origin``, ``first`` and ``end`` are word offsets within the document.
_TILE_SCHEMA = (
    f"{_ROW_KEY_SCHEMA}, shortest LONG, origin LONG, first LONG, end LONG, words BINARY"
)

# Each word in [start, end) equals the word ``period`` positions later.
_FRAGMENT_SCHEMA = f"{_ROW_KEY_SCHEMA}, period LONG, start LONG, end LONG"

# Minimum boundaries per tile, which keeps the overlap margins shorter than the tile's core.
_MIN_BOUNDARIES = 4

# Number of words compared in the vectorized prefilter, which lets most boundaries skip Z-functions.
_PREFILTER_WORDS = 8

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class RunSearchParams:
    """Run detection thresholds and tiling settings. Tiling never affects the results.

    Attributes:
        min_words: Minimum number of words in a run.
        min_repeats: Minimum number of periods a run must span.
        tile_words: Target number of words per tile, increased if the octave requires more.
        spread_bytes: Texts larger than this have their tiles shuffled across tasks.
            All other tiles are processed in the task that builds them.
    """

    min_words: int = 6
    min_repeats: int = 4
    tile_words: int = 4096
    spread_bytes: int = 1 << 18

    def __post_init__(self):
        if self.min_repeats < 2 or self.tile_words < 1:
            raise ValueError(
                "a run spans at least two periods, and a tile at least one word"
            )

    def stride(self, min_period: int) -> int:
        """Return an octave's boundary spacing: the minimum number of repeated words in its runs."""
        return (self.min_repeats - 1) * min_period


def find_runs(docs: DataFrame, params: RunSearchParams | None = None) -> DataFrame:
    """Return ``(doc_id, start, length, period)`` for every run, in words with a 0-based start.

    Null, empty and blank texts have no runs, and empty input gives no rows. Long texts are not
    truncated. Rows are deduplicated by id and text; ids may be null.
    """
    runs = _detect_runs(docs, params or RunSearchParams())
    return runs.select(plain_id(F.col("row.id")).alias(ID), "start", "length", "period")


def collapse_runs(docs: DataFrame, params: RunSearchParams | None = None) -> DataFrame:
    """Collapse each run in ``text`` to its first period.

    A word and its leading whitespace are removed if the word falls after the first period of any
    run. Adds ``runs``: the ``start``, ``length`` and ``period`` of each run, in words of the
    original text, ordered by start and period. Texts without runs, including null and empty ones,
    are unchanged. Long texts are not truncated, duplicate rows and null ids are preserved, and empty
    input gives empty output. Other columns pass through, but an existing ``runs`` is overwritten.
    """
    sorted_runs = F.sort_array(F.collect_list(F.struct("start", "length", "period")))
    runs_df = (
        _detect_runs(docs, params or RunSearchParams())
        .groupBy("row")
        .agg(sorted_runs.alias("found"))
    )
    runs_df = materialize(runs_df, "runs")
    n_runs = runs_df.agg(F.zeroifnull(F.sum(F.size("found")))).first()[0]

    def get_repeat_indices(run: Column) -> Column:
        return F.sequence(
            run["start"] + run["period"], run["start"] + run["length"] - 1
        )

    def build_columns(runs: Column) -> dict[str, Column]:
        words = F.regexp_extract_all(
            docs[TEXT], F.lit(f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]*+"), 0
        )
        drop_indices = F.flatten(F.transform(runs, get_repeat_indices)).cast(
            "array<int>"
        )
        return {
            TEXT: F.when(runs.isNull(), docs[TEXT]).otherwise(
                concat_excluding(words, drop_indices, "")
            ),
            "runs": F.coalesce(runs, F.array()),
        }

    return apply_findings(docs, MaterializedTable(runs_df, n_runs).side, build_columns)


def audit_runs(collapsed_df: DataFrame) -> DataFrame:
    """Summarize each row of the ``collapse_runs`` output in a few compact columns.

    Returns ``doc_id``, ``n_runs``, and the ``start``, ``length``, ``period`` and ``exponent_milli``
    (repeat count times 1000) of the most repeated run. Ties go to the first run, and these four are
    null if there are no runs. ``runs_sha256`` hashes one ``start,length,period`` line per run, and
    ``collapsed_sha256`` hashes the remaining words joined by single spaces.
    """

    def pick_most_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    normalized_text = F.regexp_replace(
        text_or_empty(collapsed_df), f"[{_WHITESPACE_CHARS}]{{2,}}|[\\x09-\\x0D]", " "
    )
    summary_df = collapsed_df.select(
        ID,
        F.size("runs").cast("long").alias("n_runs"),
        F.aggregate("runs", F.get("runs", 0), pick_most_repeated).alias("best"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(F.trim(normalized_text), 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * best.length DIV best.period").alias("exponent_milli")
    return summary_df.select(
        ID, "n_runs", "best.*", exponent, "runs_sha256", "collapsed_sha256"
    )


def z_function(words: list[int], n_shifts: int) -> list[int]:
    """Return the common prefix length of ``words`` and ``words[i:]`` for each ``i < n_shifts``."""
    size, left, right = len(words), 0, 0
    z_values = [size] + [0] * (n_shifts - 1)
    for shift in range(1, min(n_shifts, size)):
        n = min(right - shift, z_values[shift - left]) if shift < right else 0
        while shift + n < size and words[n] == words[shift + n]:
            n += 1
        z_values[shift] = n
        if shift + n > right:
            left, right = shift, shift + n
    return z_values


def _detect_runs(docs: DataFrame, params: RunSearchParams) -> DataFrame:
    """Return ``(row, period, start, length)`` for every run."""
    limit_batch_size(docs.sparkSession)

    def tile_texts(batches: Batches) -> Batches:
        return (
            tiles
            for batch in split_batches(batches)
            for tiles in _build_tiles(batch, params)
        )

    def scan_tiles(batches: Batches) -> Batches:
        for tiles in batches:
            min_periods = tiles["shortest"].to_numpy()
            for min_period in np.unique(min_periods).tolist():
                yield _find_fragments(
                    tiles.filter(min_periods == min_period), min_period, params
                )

    texts = docs.select(row_key(docs).alias("row"), valid_utf8_text(docs).alias(TEXT))
    is_long = F.octet_length(TEXT) > params.spread_bytes
    local_df = texts.filter(~is_long).mapInArrow(
        lambda batches: scan_tiles(tile_texts(batches)), _FRAGMENT_SCHEMA
    )
    shuffled_df = texts.filter(is_long).mapInArrow(tile_texts, _TILE_SCHEMA)
    shuffled_df = shuffled_df.dropDuplicates(["row", "shortest", "first"]).mapInArrow(
        scan_tiles, _FRAGMENT_SCHEMA
    )
    return _merge_fragments(local_df.union(shuffled_df).distinct(), params)


def _merge_fragments(fragments: DataFrame, params: RunSearchParams) -> DataFrame:
    window = Window.partitionBy("row", "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    length = F.max("end") + F.col("period") - F.min("start")
    min_length = F.greatest(
        F.lit(params.min_words), params.min_repeats * F.col("period")
    )
    return (
        fragments.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("follows_gap").over(window))
        .groupBy("row", "period", "run")
        .agg(F.min("start").alias("start"), length.alias("length"))
        .filter(F.col("length") >= min_length)
        .drop("run")
    )


def _build_tiles(texts: pa.RecordBatch, params: RunSearchParams) -> Batches:
    """Yield one batch of tiles per octave, skipping texts too short for a run in that octave."""
    _, word_ids, n_words = split_words(texts[TEXT])
    text_starts = sizes_to_offsets(n_words)
    for octave in range(int(n_words.max() // params.min_repeats).bit_length()):
        min_period = 2**octave
        stride = params.stride(min_period)
        core_size = stride * max(_MIN_BOUNDARIES, params.tile_words // stride)
        n_tiles = -(-(n_words - min_period) // core_size) * (
            n_words >= params.min_repeats * min_period
        )
        text_indices = np.repeat(np.arange(len(texts)), n_tiles)
        first = core_size * concat_ranges(np.zeros_like(n_tiles), n_tiles)
        origin = np.maximum(first - stride, 0)
        sizes = (
            np.minimum(first + core_size + 2 * min_period, n_words[text_indices])
            - origin
        )
        words = word_ids[concat_ranges(text_starts[text_indices] + origin, sizes)]
        yield pa.record_batch(
            {
                "row": texts["row"].take(text_indices),
                "shortest": np.full(len(text_indices), min_period),
                "origin": origin,
                "first": first,
                "end": np.minimum(
                    first + core_size, n_words[text_indices] - min_period
                ),
                "words": binary_array(words, sizes_to_offsets(sizes)),
            }
        )


def _find_fragments(
    tiles: pa.RecordBatch, min_period: int, params: RunSearchParams
) -> pa.RecordBatch:
    """Find run fragments in tiles of one octave, merging overlapping fragments within each tile."""
    data, byte_offsets = utf8_bytes(tiles["words"])
    words = data.view(np.int32)
    stride = params.stride(min_period)
    tile_offsets = byte_offsets // words.itemsize
    origin, first, end = (tiles[name].to_numpy() for name in ("origin", "first", "end"))
    shifts = tile_offsets[:-1] - origin
    counts = -(-(end - first) // stride)
    tile_indices = np.repeat(np.arange(len(tiles)), counts)
    boundaries = (first + shifts)[tile_indices] + stride * concat_ranges(
        np.zeros_like(counts), counts
    )
    candidates = _prefilter_boundaries(words, boundaries, min_period, stride)

    fragments = []
    last_fragments = {}
    tile_offsets = tile_offsets.tolist()
    for tile, boundary in zip(
        tile_indices[candidates].tolist(), boundaries[candidates].tolist()
    ):
        before = words[max(tile_offsets[tile], boundary - stride) : boundary].tolist()
        after = words[
            boundary : min(tile_offsets[tile + 1], boundary + stride + 2 * min_period)
        ].tolist()
        for period, n_left, n_right in _find_crossing_periods(
            before, after, min_period, stride
        ):
            fragment = last_fragments.get((tile, period))
            if fragment is None or fragment[-1] < boundary - n_left:
                fragment = last_fragments[tile, period] = [
                    tile,
                    period,
                    boundary - n_left,
                    0,
                ]
                fragments.append(fragment)
            fragment[-1] = boundary + n_right

    tile_indices, periods, starts, ends = np.array(fragments, np.int64).reshape(-1, 4).T
    columns = [
        tiles["row"].take(tile_indices),
        periods,
        starts - shifts[tile_indices],
        ends - shifts[tile_indices],
    ]
    return pa.record_batch(columns, ["row", "period", "start", "end"])


def _prefilter_boundaries(
    words: np.ndarray, boundaries: np.ndarray, min_period: int, stride: int
) -> np.ndarray:
    """Return the indices of boundaries that a run may cross.

    A crossing run's period must match at the boundary and for half a stride on at least one side.
    """
    padded = np.pad(words, (0, 2 * min_period), constant_values=-1)
    lookahead = np.lib.stride_tricks.sliding_window_view(padded, min_period)[
        boundaries + min_period
    ]
    candidates, period_offsets = np.nonzero(lookahead == words[boundaries, None])
    positions = boundaries[candidates, None]
    repeat_positions = positions + min_period + period_offsets[:, None]

    def matches_at(offsets: np.ndarray) -> np.ndarray:
        original, repeated = (
            padded.take(pos + offsets, mode="clip")
            for pos in (positions, repeat_positions)
        )
        return (original == repeated).all(axis=1)

    offsets = np.arange(min(_PREFILTER_WORDS, -(-stride // 2)))
    return np.unique(candidates[matches_at(offsets) | matches_at(-1 - offsets)])


def _find_crossing_periods(
    before: list[int], after: list[int], min_period: int, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, n_left, n_right)`` for octave periods matching a stride around a boundary."""
    reversed_before = before[::-1]
    lookahead = after[: 2 * min_period]
    z_right = z_function(after, len(lookahead))
    mirror_offset = len(before) + 1 + len(lookahead)
    z_left = z_function(
        [*reversed_before, -1, *lookahead[::-1], *reversed_before],
        mirror_offset - min_period + 1,
    )

    smallest_period = 1
    for period in range(min_period, len(lookahead)):
        n_left = z_left[mirror_offset - period]
        n_right = z_right[period]
        if n_right and n_left + n_right >= stride:
            # Skip periods whose unit is itself a repetition; a lower octave reports those runs.
            while smallest_period + z_right[smallest_period] < period:
                smallest_period += 1
            if smallest_period == period or period % smallest_period:
                yield period, n_left, n_right

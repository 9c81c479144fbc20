"""Detect benchmark contamination in training text and remove the matching spans or documents.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters; only A-Z is lowercased for
comparison. Each benchmark item yields n-grams of ``window`` words, or a single n-gram if the item
is shorter. Their prefix hashes are broadcast and probed at every position of every text, and each
candidate match is verified word by word. If the n-grams, or even their hashes, are too large to
broadcast, a salted shuffle join gives the same result. Uses only built-in Spark functions.

In all three operators, null or empty texts have no words and are never contaminated, items without
words match nothing, and items with the same id count as one. A null item id becomes an empty
string.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import (
    ID,
    TEXT,
    concat_excluding,
    plain_id,
    row_key,
    text_or_empty,
    apply_findings,
    drop_rows_by_key,
)
from starcast.llm.stored import broadcast_max_rows, store
from starcast.operators.skew import plan_join_keys
from starcast.sources.scratch import materialize

_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Assumed row size, used to convert the broadcast row limit to bytes.
_BYTES_PER_ROW = 96
_PREFIX_BYTES = 12


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``(doc_id, n_words, spans, item_ids)`` for every document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``spans`` lists the maximal runs of
    words covered by matching n-grams, as a zero-based ``start`` and a ``length``. ``item_ids``
    holds the ids of the matched items as sorted strings. Null document ids are preserved, and rows
    with the same id and text are deduplicated. Null or empty texts have no words, long texts are
    scanned in full, and empty input produces no rows.
    """
    return _aggregate_hits(_scan(docs, benchmark, window)).select(
        plain_id(F.col("row.id")).alias(ID), "n_words", "spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop each row whose own text contains a benchmark n-gram. Other rows are unchanged."""
    hits = _scan(docs, benchmark, window).filter(F.col("item_ids").isNotNull())
    return drop_rows_by_key(docs, store(hits.select("row").distinct(), "contaminated"))


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping every row.

    Adds ``n_cut``, the number of words removed. The remaining text keeps its case and punctuation.
    """
    hits = _scan(docs, benchmark, window).filter(F.col("item_ids").isNotNull())
    removals = materialize(
        _aggregate_hits(hits).select("row", F.col("places").alias("found")), "cuts"
    )
    return apply_findings(docs, removals, _build_word_removal_columns)


def _words(text: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = F.length(text) == F.octet_length(text)
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(ascii_lowered)
    return F.regexp_extract_all(lowered, F.lit(f"{_WORD_CHARACTER}+"), 0)


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct benchmark n-grams as ``phrase`` arrays, with their ``item_ids``."""
    item_id = F.coalesce(benchmark["item_id"].cast("string"), F.lit(""))
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    return (
        benchmark.select(
            item_id.alias("item_id"), _words(text_or_empty(benchmark)).alias("words")
        )
        .filter(F.size("words") > 0)
        .select(
            "item_id",
            "words",
            F.explode(F.sequence(F.lit(1), last_start)).alias("start"),
        )
        .groupBy(F.slice("words", F.col("start"), window).alias("phrase"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _scan(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``(row, n_words, start, width, item_ids)`` for each verified n-gram match.

    The first position of each text is always included, with null ``item_ids`` if it has no match,
    so that a single pass also covers uncontaminated documents.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    ngrams = materialize(_windows(benchmark, window), "windows")
    prefix_length, n_ngrams, n_bytes = ngrams.agg(
        F.coalesce(F.min(F.size("phrase")), F.lit(window)),
        F.count("*"),
        F.zeroifnull(F.sum(F.octet_length(F.concat_ws(" ", "phrase", "item_ids")))),
    ).first()
    max_broadcast_bytes = _BYTES_PER_ROW * broadcast_max_rows(docs.sparkSession)

    # Joining on the prefix hash narrows down which n-gram lengths to check at each position.
    prefix_hash = F.xxhash64(F.slice("phrase", 1, prefix_length)).alias("opening")
    prefixes = ngrams.select(prefix_hash, F.size("phrase").alias("width")).distinct()
    positions = _hash_word_prefixes(docs, prefix_length)
    is_first = F.col("start") == 0
    lookahead = F.slice("words", F.col("start") + 1, window)
    if n_ngrams * _PREFIX_BYTES <= max_broadcast_bytes:
        candidates = positions.join(
            F.broadcast(prefixes), "opening", "left"
        ).withColumn("words", lookahead)
    else:
        candidates = store(prefixes, "openings").look_up(
            positions.withColumn("words", lookahead), "opening"
        )
    candidates = candidates.filter(is_first | F.col("width").isNotNull())
    candidates = candidates.withColumn("phrase", F.slice("words", 1, "width")).drop(
        "words"
    )

    if n_ngrams * _BYTES_PER_ROW + n_bytes <= max_broadcast_bytes:
        hits = candidates.join(F.broadcast(ngrams), "phrase", "left")
    else:
        candidates = materialize(candidates, "tries")
        hits = plan_join_keys(candidates, "phrase")[0].join(candidates, ngrams)
    hits = hits.filter(is_first | F.col("item_ids").isNotNull())
    return hits.select(
        "row", "n_words", "start", F.array_size("phrase").alias("width"), "item_ids"
    )


def _hash_word_prefixes(docs: DataFrame, prefix_length: int) -> DataFrame:
    """Explode texts to one row per ``start`` position, hashing the next ``prefix_length`` words."""
    last_start = F.greatest(F.size("words") - prefix_length, F.lit(0))
    prefix_hash = F.xxhash64(F.slice("words", F.col("start") + 1, prefix_length))
    return (
        docs.select(
            row_key(docs).alias("row"), _words(text_or_empty(docs)).alias("words")
        )
        .select(
            "*",
            "row.id",
            F.explode_outer(F.sequence(F.lit(0), last_start)).alias("start"),
        )
        .withColumns({"n_words": F.size("words").cast("long"), "opening": prefix_hash})
    )


def _aggregate_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits per document.

    The size of ``places`` is bounded by the document length, and ``item_ids`` by the benchmark size.
    """
    is_hit = F.col("item_ids").isNotNull()
    hit_positions = F.when(
        is_hit, F.sequence("start", F.col("start") + F.col("width") - 1)
    )

    def collect_sorted_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    positions = F.col("places")
    span_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    span_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start + 1).alias("length")
        ),
    )
    return (
        hits.groupBy("row", "n_words")
        .agg(
            collect_sorted_union(hit_positions).alias("places"),
            collect_sorted_union(F.col("item_ids")).alias("item_ids"),
        )
        .withColumn("spans", spans)
    )


def _build_word_removal_columns(places: Column) -> dict[str, Column]:
    text = F.col(TEXT)
    words = F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+{_SEPARATOR}*"), 0)
    leading_separators = F.regexp_extract(text, f"^{_SEPARATOR}*", 0)
    cleaned_text = F.concat(leading_separators, concat_excluding(words, places, ""))
    return {
        TEXT: F.when(places.isNull(), text).otherwise(cleaned_text),
        "n_cut": F.zeroifnull(F.array_size(places)).cast("long"),
    }

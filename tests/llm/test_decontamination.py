"""Test decontamination against a brute-force n-gram search at every word position."""

import random
from collections import Counter

from starcast.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_native_plan,
    row_multiset,
    documents,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (2, "The quick, brown fox jumps over it."),
    (10, "quick brown fox jumps"),
    (3, "Élan vital"),
    (3, "lone"),
    (None, "an item without id"),
    (4, "?!"),
    (5, None),
]

DOCUMENT_ROWS = [
    (1, "  Well: THE quick_brown-fox jumps; later, a lone word."),
    (2, "quick brown fox"),
    (3, "élan vital"),
    (4, "Élan VITAL"),
    (4, "Élan VITAL"),
    (4, "same id, clean text"),
    (None, "an item without id"),
    (5, None),
    (6, ""),
    (7, "filler " * 50_000 + "fox jumps over it"),
    (8, "lone " * 20_000),
]


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id LONG, text STRING")
    )


def collect_contamination_results(result):
    for doc_id, n_words, spans, item_ids in result.collect():
        assert all(a.start + a.length < b.start for a, b in zip(spans, spans[1:]))
        positions = tuple(start + n for start, length in spans for n in range(length))
        yield doc_id, n_words, positions, tuple(item_ids)


def test_edge_case_documents_and_benchmark_items(spark, either_plan):
    result = find_contamination(
        documents(spark, DOCUMENT_ROWS), create_benchmark_df(spark, BENCHMARK_ITEMS), 4
    )
    assert Counter(collect_contamination_results(result)) == Counter(
        brute_force.find_benchmark_hits(DOCUMENT_ROWS, BENCHMARK_ITEMS, 4)
    )
    assert_native_plan(result)


def test_overlapping_windows_of_different_widths(spark, either_plan):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abcD", k=rng.randrange(60)))) for n in range(150)]
    items = [(n, ",".join(rng.choices("Abcd", k=rng.randint(3, 9)))) for n in range(12)]
    result = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, items), 5
    )
    assert Counter(collect_contamination_results(result)) == Counter(
        brute_force.find_benchmark_hits(rows, items, 5)
    )


def test_drops_contaminated_rows(spark, either_plan):
    result = drop_contaminated(
        documents(spark, DOCUMENT_ROWS), create_benchmark_df(spark, BENCHMARK_ITEMS), 4
    )
    assert row_multiset(result, "doc_id", "text") == Counter(
        DOCUMENT_ROWS[idx] for idx in (1, 2, 5, 7, 8)
    )
    assert_extra_columns_preserved(result)


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    result = cut_contaminated_spans(
        documents(spark, DOCUMENT_ROWS), create_benchmark_df(spark, BENCHMARK_ITEMS), 4
    )
    assert row_multiset(result, "doc_id", "text", "n_cut") == {
        (1, "  Well: later, a word.", 6): 1,
        (2, "quick brown fox", 0): 1,
        (3, "élan vital", 0): 1,
        (4, "", 2): 2,
        (4, "same id, clean text", 0): 1,
        (None, "", 4): 1,
        (5, None, 0): 1,
        (6, "", 0): 1,
        (7, "filler " * 50_000, 4): 1,
        (8, "", 20_000): 1,
    }
    assert_extra_columns_preserved(result)


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, DOCUMENT_ROWS), create_benchmark_df(spark, [])
    )
    assert Counter(collect_contamination_results(result)) == Counter(
        brute_force.find_benchmark_hits(DOCUMENT_ROWS, [], 10)
    )

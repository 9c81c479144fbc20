"""Test exact deduplication against a brute-force grouping by whitespace-normalized text."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcast.llm import exact_dedup
from starcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm import brute_force
from tests.llm.corpus import assert_extra_columns_preserved, row_multiset, documents

LONG_TEXT = "word " * 200_000

EDGE_CASE_ROWS = [
    (5, "a b"),
    (3, "a \t\r\n\x0b\x0cb"),
    (4, "a\nb"),
    (None, "a b"),
    (6, "a b "),
    (7, "A b"),
    (8, "a b"),
    (9, None),
    (10, ""),
    (11, " "),
    (12, "twice"),
    (12, "twice"),
    (13, "same  id"),
    (13, "same id"),
    (13, "a b"),
    (None, "no id"),
    (-1, LONG_TEXT + "end"),
    (14, LONG_TEXT + " end"),
    (15, LONG_TEXT + "End"),
]


def test_edge_case_rows(spark, either_plan):
    result = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert row_multiset(result) == brute_force.exact_duplicate_groups(EDGE_CASE_ROWS)


@pytest.mark.parametrize("fan_in", [2, 3, 8])
def test_deep_merge_trees_with_hot_key(spark, monkeypatch, fan_in):
    monkeypatch.setattr(exact_dedup, "_ROWS_PER_SOURCE", 100)
    monkeypatch.setattr(exact_dedup, "_BLOCK_BITS", 3)
    rng = random.Random(fan_in)
    rows = [(n, f"text {rng.randrange(900)}" if n % 3 else "hot") for n in range(2000)]
    rng.shuffle(rows)
    result = find_exact_duplicates(documents(spark, rows), fan_in, compare_texts=False)
    assert row_multiset(result) == brute_force.exact_duplicate_groups(rows)


def test_fingerprint_collisions_do_not_merge_different_texts(spark, monkeypatch):
    original_fingerprint = exact_dedup._fingerprint

    def colliding_fingerprint(text, seed):
        weak_fingerprint = original_fingerprint(text, seed).withField(
            "digest", F.lit(bytes(32))
        )
        return (
            weak_fingerprint
            if seed
            else weak_fingerprint.withField("check", F.lit(0).cast("long"))
        )

    monkeypatch.setattr(exact_dedup, "_fingerprint", colliding_fingerprint)
    docs = documents(spark, [(1, "aa"), (2, "bb"), (3, "aa"), (4, "c")])
    assert set(row_multiset(find_exact_duplicates(docs), "doc_id", "keep_id")) == {
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 4),
    }


def test_keeps_one_unmodified_row_per_group(spark, either_plan):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = drop_exact_duplicates(docs)
    assert result.columns == docs.columns
    expected_ids = [
        row[:1] for row in brute_force.exact_duplicate_groups(EDGE_CASE_ROWS) if row[3]
    ]
    assert row_multiset(result, "doc_id") == Counter(expected_ids)
    assert set(row_multiset(result, "doc_id", "text")) <= set(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(result)


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []

"""Test that detected runs match a brute-force search over all periods, regardless of tile size."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.periodic_runs import (
    RunSearchParams,
    audit_runs,
    collapse_runs,
    find_runs,
    z_function,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    documents,
    random_words,
)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def make_nested_repeats(rng, depth=3):
    """Generate nested repeats from a small vocabulary, often truncating the last repeat."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    parts = (
        make_nested_repeats(rng, depth - 1) * rng.choice([1, 1, 4, 5]) for _ in range(2)
    )
    words = [word for part in parts for word in part]
    return words[: len(words) - rng.randrange(2)]


def make_edge_case_rows():
    rng = random.Random(0)
    rows = [(doc_id, " ".join(make_nested_repeats(rng))) for doc_id in range(150)]
    rows += [
        (None, "x " * 9),
        (None, None),
        (200, ""),
        (201, " \n"),
        (202, "a a a a a"),
    ]
    rows += [
        (203, "é\tÉ\né É\r\né\x0bÉ é\x0cÉ  "),
        (204, "a " * 300),
        (204, "b c " * 5),
    ]
    return [*rows, rows[0], rows[0]]


@given(st.lists(st.integers(0, 1), min_size=1, max_size=30))
def test_z_function(words):
    def common_prefix_length(shift):
        suffix_length = len(words) - shift
        return next(
            (n for n in range(suffix_length) if words[n] != words[shift + n]),
            suffix_length,
        )

    assert z_function(words, len(words)) == list(
        map(common_prefix_length, range(len(words)))
    )


@pytest.mark.parametrize(
    "search",
    [
        RunSearchParams(),
        RunSearchParams(tile_words=1, spread_bytes=400),
        RunSearchParams(min_words=2, min_repeats=2, tile_words=7),
        RunSearchParams(min_words=20, min_repeats=3, tile_words=1, spread_bytes=0),
    ],
    ids=["usual", "small tiles", "squares", "all spread"],
)
def test_runs_match_brute_force(spark, search):
    expected = Counter(
        (doc_id, *run)
        for doc_id, text in set(make_edge_case_rows())
        for run in brute_force.runs(
            split_words(text), search.min_words, search.min_repeats
        )
    )
    assert max(period for *_, period in expected) > 64
    assert (
        row_multiset(find_runs(documents(spark, make_edge_case_rows()), search))
        == expected
    )


def test_collapse_keeps_all_rows_and_first_period_of_each_run(spark, either_plan):
    collapsed_df = collapse_runs(documents(spark, make_edge_case_rows()))
    expected = Counter(
        brute_force.audit_repeated_runs(doc_id, split_words(text))
        for doc_id, text in make_edge_case_rows()
    )
    assert row_multiset(audit_runs(collapsed_df)) == expected
    assert_extra_columns_preserved(collapsed_df)


def test_collapse_preserves_whitespace_outside_runs(spark):
    repeated_text = " Go\n\n" + "on and\t" * 4 + "stop. "
    rows = [(1, repeated_text, "old"), (2, "a  b\n", "old"), (3, None, None)]
    result = (
        collapse_runs(documents(spark, rows, ", runs STRING"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [" Go\n\non and\tstop. ", "a  b\n", None]
    assert [list(map(tuple, row.runs)) for row in result] == [[(1, 8, 2)], [], []]


def test_finds_long_and_short_periods_in_very_long_text(spark):
    chapter = [
        f"{word}{n}" for n, word in enumerate(random_words(random.Random(1), 30_000))
    ]
    text = " ".join(["start", *chapter * 4, *chapter[:5], *["ha"] * 100_000, "end"])
    runs = row_multiset(find_runs(documents(spark, [(1, text)])))
    assert set(runs) == {(1, 1, 120_005, 30_000), (1, 120_006, 100_000, 1)}


def test_empty_table(spark):
    assert audit_runs(collapse_runs(documents(spark, []))).collect() == []


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="two periods"):
        RunSearchParams(min_repeats=1)

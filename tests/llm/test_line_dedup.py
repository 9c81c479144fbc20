"""Test line deduplication against exact distinct-site counts."""

import random
from collections import Counter, defaultdict

import pytest

from starcast.llm.line_dedup import remove_boilerplate
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_native_plan,
    row_multiset,
    documents,
)

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed"]


def test_edge_case_rows(spark, either_plan):
    rows = [
        (1, "menu\nown words\n\n  menu\r\n", "a"),
        (2, "menu", "b"),
        (2, "menu", "b"),
        (2, "other text\nmenu\n", "c"),
        (None, "menu\ntwo sites", None),
        (None, "two sites", "a"),
        (3, "two sites\nMenu", "b"),
        (4, None, "a"),
        (5, "", None),
        (6, "\n".join(["menu", "one site"] * 30_000), "a"),
    ]
    result = remove_boilerplate(documents(spark, rows, ", source STRING"), min_sites=3)
    assert row_multiset(result, *RESULT_COLUMNS) == Counter(
        brute_force.remove_boilerplate_lines(rows, 3)
    )
    assert (1, "own words\n\n", 5, 2) in row_multiset(result, *RESULT_COLUMNS)
    assert_extra_columns_preserved(result)
    assert_native_plan(result)


@pytest.mark.parametrize("sketch_bits", [4, 12])
def test_lines_near_threshold_match_exact_counts(spark, sketch_bits):
    rng = random.Random(1)
    lines_by_site = defaultdict(list)
    for n_sites in [*range(90, 111), 5, 300]:
        for site in rng.sample(range(300), n_sites):
            lines_by_site[site].append(f"on {n_sites} sites")
    rows = [
        (site, "\n".join(lines), f"site{site}") for site, lines in lines_by_site.items()
    ]
    docs_df = documents(spark, rows, ", host STRING")
    result = remove_boilerplate(
        docs_df, site="host", min_sites=100, sketch_bits=sketch_bits
    )
    assert row_multiset(result, *RESULT_COLUMNS) == Counter(
        brute_force.remove_boilerplate_lines(rows, 100)
    )


def test_empty_table(spark):
    assert remove_boilerplate(documents(spark, [], ", source STRING")).collect() == []

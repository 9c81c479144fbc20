"""Test token alignment against a byte-level reference built from the tokenizer libraries' output."""

import random
from collections import Counter

import pytest

from starcast.llm.stored import BROADCAST_MAX_ROWS_CONF
from starcast.llm.token_alignment import align_tokens, count_links, score_links
from tests.llm import brute_force
from tests.llm.corpus import row_multiset, documents, random_words

SCORE_COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
]


def make_edge_case_rows():
    rng = random.Random(0)
    fragments = [
        *" \n\t.,'é語😀\x00",
        "  ",
        "the",
        "ing",
        "123",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "ﬁ",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(200)]
    rows += [(None, "No id."), (300, None), (301, " "), (302, "a literal ▁ is lost")]
    return [
        *rows,
        (303, " ".join(random_words(rng, 100_000))),
        rows[7],
        rows[7],
        (7, "the same id"),
    ]


@pytest.fixture(scope="module")
def expected(both_tokenizers):
    return Counter(
        brute_force.score_alignments(make_edge_case_rows(), *both_tokenizers)
    )


@pytest.mark.parametrize(
    "room", [500_000, 300, -1], ids=["broadcast", "partly", "shuffled"]
)
def test_scores_match_brute_force(spark, configure, both_tokenizers, expected, room):
    configure(
        {BROADCAST_MAX_ROWS_CONF: room, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    scored_df = score_links(
        align_tokens(documents(spark, make_edge_case_rows()), *both_tokenizers)
    )
    assert row_multiset(scored_df, *SCORE_COLUMNS) == expected
    assert (302, 0, 0, 0, 0, 0, 0, "") in expected


def test_links_and_counts_match_brute_force(spark, both_tokenizers):
    rows = make_edge_case_rows()[:60]
    links_by_doc = [
        links
        for _, links in brute_force.alignments(
            [text for _, text in rows], *both_tokenizers
        )
    ]
    aligned_df = align_tokens(documents(spark, rows), *both_tokenizers)
    for row in aligned_df.collect():
        expected_links = sorted(
            (*pair, n) for pair, n in Counter(links_by_doc[row.doc_id]).items()
        )
        assert list(map(tuple, row.links)) == expected_links

    doc_counts = Counter(pair for links in links_by_doc for pair in set(links))
    assert set(row_multiset(count_links(aligned_df))) == {
        (a, b, n, n == max(count for pair, count in doc_counts.items() if pair[0] == a))
        for (a, b), n in doc_counts.items()
    }


def test_identical_tokenizers_align_one_to_one(spark, both_tokenizers):
    for path in both_tokenizers:
        (row,) = align_tokens(
            documents(spark, [(1, "Twice  the same.")]), path, path
        ).collect()
        assert row.n_a == row.n_b == row.n_groups == row.n_links > 3
        assert all(link.a_id == link.b_id for link in row.links)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty table", "no tokens"])
def test_empty_table_and_null_text(spark, both_tokenizers, rows):
    scored_df = score_links(align_tokens(documents(spark, rows), *both_tokenizers))
    assert list(row_multiset(scored_df, *SCORE_COLUMNS)) == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ] * len(rows)

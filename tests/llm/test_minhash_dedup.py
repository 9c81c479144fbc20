"""Test that LSH forest components match an all-pairs comparison and that cost stays linear."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm import minhash_dedup
from starcast.llm.lsh_forest import LSHForest
from starcast.llm.minhash_dedup import drop_minhash_duplicates, find_minhash_duplicates
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    documents,
    random_words,
)

COMPONENT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def apply_random_edits(rng, words, n_edits, replacements=None):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            replacements or random_words(rng, 1)
        )
    return words


def numbered(texts):
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def make_edge_case_rows():
    """Build near-threshold variants of one text, a chain of edits, similar pairs, and edge cases."""
    rng = random.Random(0)
    base = random_words(rng, 120)
    chain = [random_words(rng, 100)]
    while len(chain) < 30:
        chain.append(apply_random_edits(rng, chain[-1], 2))
    pair_bases = [random_words(rng, 60) for _ in range(30)] + [
        random_words(rng, 50_000)
    ]
    texts = (
        [apply_random_edits(rng, base, n % 6) for n in range(120)] + chain + pair_bases
    )
    rows = numbered(
        texts
        + [
            apply_random_edits(rng, words, 1 + n % 2)
            for n, words in enumerate(pair_bases)
        ]
    )
    rows += [
        (500, None),
        (501, ""),
        (502, " \n"),
        (503, "Two words"),
        (504, "two\tWORDS"),
    ]
    rows += [(505, "É"), (506, "é")]
    return [*rows, (None, rows[3][1]), (None, "alone"), (3, "same id"), rows[150]]


@pytest.fixture
def n_confirmed(monkeypatch):
    """Record how many candidate pairs each iteration verifies against their full shingle sets."""
    counts = []
    original_confirmed = minhash_dedup._Linker._confirmed

    def confirmed_spy(linker, pairs):
        counts.append(pairs.n_rows)
        return original_confirmed(linker, pairs)

    monkeypatch.setattr(minhash_dedup._Linker, "_confirmed", confirmed_spy)
    return counts


def test_signatures_and_sketches_estimate_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(2**64, size=(400, 100), dtype=np.uint64)
    sides = (hashes[:, :90].ravel(), hashes[:, 10:].ravel())
    sizes = np.full(400, 90)
    (left_signatures, left_sketches), (right_signatures, right_sketches) = (
        LSHForest().sign(side, sizes) for side in sides
    )
    agreement = (left_signatures == right_signatures).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 256) ** 0.5, rel=0.15)
    distances = np.bitwise_count((left_sketches ^ right_sketches).view(np.uint64)).sum(
        axis=1
    )
    assert distances.mean() == pytest.approx(25.6, rel=0.05)
    assert distances.max() <= LSHForest().max_distance < 64


def test_parity_bitmaps_tightly_bound_symmetric_difference_across_widths():
    hashes = np.random.default_rng(1).integers(2**64, size=300, dtype=np.uint64)
    sets = np.append(hashes[:250], hashes[20:])
    narrow, wide = map(
        np.array, minhash_dedup.parity_bitmaps(sets, np.array([250, 280])).tolist()
    )
    diff_bits = narrow ^ wide[: len(narrow)] ^ wide[len(narrow) :]
    assert 60 <= np.bitwise_count(diff_bits.view(np.uint64)).sum() <= 20 + 50


def test_components_match_brute_force(spark, either_plan):
    result = find_minhash_duplicates(
        documents(spark, make_edge_case_rows()), 3, LSHForest(85)
    )
    assert row_multiset(
        result, *COMPONENT_COLUMNS
    ) == brute_force.near_duplicate_groups(make_edge_case_rows(), 3, 85)
    assert all(
        kept == (doc_id == component_id)
        for doc_id, _, component_id, kept in row_multiset(result)
    )


def test_finds_all_edges_in_dense_clusters(spark, configure, monkeypatch, n_confirmed):
    """Edits repeat, so no set has unique shingles. Tiny Arrow batches split up tree neighbours."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    monkeypatch.setattr(minhash_dedup, "_FIRST_MEETINGS", 16)
    rng = random.Random(1)
    base = random_words(rng, 40)
    rows = numbered(apply_random_edits(rng, base, 3, ["x"]) for _ in range(250))
    expected = brute_force.near_duplicate_groups(rows, 3, 85)
    assert 20 < len({component_id for *_, component_id in expected}) < 230
    result = find_minhash_duplicates(
        documents(spark, rows), 3, LSHForest(85, leaf_size=2)
    )
    assert row_multiset(result, *COMPONENT_COLUMNS) == expected
    assert sum(n_confirmed) < 3 * len(rows)


def test_comparisons_stay_linear_for_large_groups_and_templated_text(
    spark, n_confirmed
):
    rng = random.Random(2)
    base = random_words(rng, 200)
    paragraphs = [random_words(rng, 15) for _ in range(40)]
    near_duplicates = [apply_random_edits(rng, base, 1) for _ in range(2000)]
    templated = [
        [w for paragraph in rng.sample(paragraphs, 12) for w in paragraph]
        for _ in range(2000)
    ]
    result = find_minhash_duplicates(
        documents(spark, numbered(near_duplicates + templated))
    )
    assert row_multiset(result.filter("kept"), "doc_id").keys() == {
        (n,) for n in [0, *range(2000, 4000)]
    }
    assert 2000 <= sum(n_confirmed) + 1 < 8000


def test_drop_duplicates_keeps_one_unchanged_row_per_group(spark):
    text = " ".join(random_words(random.Random(3), 80))
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    deduped_df = drop_minhash_duplicates(
        documents(spark, rows).withColumn("number", F.lit(1))
    )
    assert row_multiset(deduped_df, "doc_id", "text") == {
        rows[1]: 1,
        rows[4]: 1,
        rows[5]: 1,
    }
    assert_extra_columns_preserved(deduped_df)


def test_empty_table(spark):
    assert find_minhash_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "shape", [{"min_percent": 0}, {"min_percent": 20}, {"n_trees": 12}]
)
def test_rejects_forest_params_with_low_recall(shape):
    with pytest.raises(ValueError):
        LSHForest(**shape)

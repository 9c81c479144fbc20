"""Test that the Jaccard join finds the same connected components as an all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.llm import fragment_overlaps, jaccard_join, shingles
from starcast.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from starcast.llm.link_groups import label_components
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    documents,
    random_words,
)


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1), "ab"
        )
    return words


def make_near_duplicate_clusters(seed):
    """Generate clusters of chained edits near the similarity threshold, all sharing a common passage."""
    rng = random.Random(seed)
    passage, texts = random_words(rng, 25), []
    for _ in range(12):
        cluster = [passage + random_words(rng, rng.randint(0, 120))]
        for _ in range(rng.randint(0, 45)):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 4))
            )
        texts += cluster
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def make_edge_case_rows():
    long_doc_words = random_words(random.Random(0), 60_000)
    ten_shingle_text = "a b c d e f g h i j k l"
    return [
        (1, None),
        (2, ""),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, " one\t"),
        (6, "one two"),
        (7, "É"),
        (8, "é"),
        (9, ten_shingle_text),
        (10, ten_shingle_text[:-2]),
        (11, ten_shingle_text[4:]),
        (12, "x x x x x x"),
        (13, "x x x"),
        (14, "row twice"),
        (14, "row twice"),
        (15, "one two"),
        (15, "same id but another text"),
        (None, "ONE"),
        (None, "no id"),
        (16, " ".join(long_doc_words)),
        (-17, " ".join(long_doc_words[:-3000])),
        (18, " ".join(long_doc_words[:40_000])),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "n_fragments"), [(3, 90, 8), (5, 80, 3), (1, 60, 1)]
)
def test_groups_transitive_near_duplicates(spark, width, percent, n_fragments):
    rows = make_near_duplicate_clusters(seed=width)
    result = find_near_duplicates(documents(spark, rows), width, percent, n_fragments)
    assert row_multiset(result) == brute_force.near_duplicate_groups(
        rows, width, percent
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_clusters(seed=7)
    first_id_by_set = {}
    expected = []
    for doc_id, text in rows:
        if (
            first_id := first_id_by_set.setdefault(
                brute_force.shingles(text, 3), doc_id
            )
        ) != doc_id:
            expected.append((first_id, doc_id, 1.0))
    for (a, id_a), (b, id_b) in itertools.combinations(first_id_by_set.items(), 2):
        if 100 * len(a & b) >= 85 * len(a | b):
            expected.append((id_a, id_b, len(a & b) / len(a | b)))
    assert row_multiset(find_similar_pairs(documents(spark, rows), 3, 85)) == Counter(
        expected
    )


def test_edge_case_rows_and_threshold_boundary(spark, either_plan):
    actual = row_multiset(
        find_near_duplicates(documents(spark, make_edge_case_rows()), 3, 90)
    )
    assert actual == brute_force.near_duplicate_groups(make_edge_case_rows(), 3, 90)
    assert {(10, 9, 9), (11, 8, 11)} <= set(actual)


@pytest.mark.parametrize("with_original", [True, False])
def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch, with_original):
    pair_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(index, pairs):
        pair_counts.append(pairs.n_rows)
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rng = random.Random(2)
    original = random_words(rng, 150)
    texts = [original] * with_original
    while len(texts) < 1500:
        pos = rng.randrange(150)
        texts.append([*original[:pos], f"edit{len(texts)}", *original[pos + 1 :]])
    docs = documents(spark, enumerate(map(" ".join, texts)))
    assert row_multiset(find_near_duplicates(docs, 3, 90), "component_id") == {
        (0,): 1500
    }
    assert sum(pair_counts) < 5 * 1500


def compute_expected_components(texts, width, threshold_pct):
    """Compute ``(doc_id, n_shingles, component_id)`` rows, using a matrix product for pairwise overlaps."""
    sets = [brute_force.shingles(text, width) for text in texts]
    vocab = {}
    doc_indices = [
        [vocab.setdefault(shingle, len(vocab)) for shingle in shingle_set]
        for shingle_set in sets
    ]
    incidence = np.zeros((len(sets), len(vocab)), np.float32)
    for row, indices in zip(incidence, doc_indices):
        row[indices] = 1
    sizes = incidence.sum(axis=1)
    overlaps = incidence @ incidence.T
    labels = np.arange(len(sets))
    for a, b in np.argwhere(
        100 * overlaps >= threshold_pct * (sizes + sizes[:, None] - overlaps)
    ):
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return Counter(zip(range(len(sets)), map(len, sets), labels.tolist()))


def test_documents_with_shared_paragraphs_avoid_all_pairs_comparison(
    spark, monkeypatch, tmp_path
):
    compared_pairs = Counter()
    original_verify = jaccard_join._verified

    def verify_spy(index, pairs):
        compared_pairs.update(
            frozenset((pair.a, pair.b)) for pair in pairs.rows.collect()
        )
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rng = random.Random(4)
    paragraphs = [" ".join(random_words(rng, 40)) for _ in range(40)]
    texts = [rng.sample(paragraphs, 20) for _ in range(4800)]
    texts += [rng.sample(text[:6], 6) + text[6:] for text in rng.choices(texts, k=200)]
    texts = list(map(" ".join, texts))
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    for start in range(0, len(texts), 625):
        pq.write_table(table.slice(start, 625), tmp_path / f"{start}.parquet")
    actual = row_multiset(
        find_near_duplicates(spark.read.parquet(str(tmp_path)), 3, 90)
    )
    assert actual == compute_expected_components(texts, 3, 90)
    assert len({component for *_, component in actual}) == 4800
    assert set(compared_pairs.values()) == {1} and len(compared_pairs) < 30 * len(texts)


def test_overlap_counts_are_exact_and_sets_are_not_shuffled_per_pair(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(fragment_overlaps, "_BLOCK_HOSTS", 25)
    monkeypatch.setattr(fragment_overlaps, "_LANE_GUESTS", 50)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})
    rng = random.Random(5)
    sets = [set(rng.sample(range(-40, 40), rng.randint(1, 30))) for _ in range(100)]
    parts = [
        [[n for n in hashes if n % 3 == fragment] for fragment in range(3)]
        for hashes in sets
    ]
    sets_df = spark.createDataFrame(
        enumerate(parts), "node LONG, parts ARRAY<ARRAY<LONG>>"
    )
    pairs = [
        (a, b, len(sets[a]) + len(sets[b]))
        for a, b in itertools.combinations(range(100), 2)
    ]
    pairs_df = spark.createDataFrame(pairs, "a LONG, b LONG, total LONG")
    assert row_multiset(fragment_overlaps.count_overlaps(sets_df, pairs_df)) == Counter(
        (a, b, total, len(sets[a] & sets[b]))
        for a, b, total in pairs
        if sets[a] & sets[b]
    )
    assert fragment_overlaps.plan_set_routing(pairs_df).count() < len(pairs) / 10


def test_counts_exclusive_shingles_with_duplicates_and_multiple_fragments_per_task(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(shingles, "_BYTES_PER_FRAGMENT", 2000)
    monkeypatch.setattr(shingles, "_MAX_TASKS", 3)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    rng = random.Random(6)
    rows = [
        (max(n, 200), " ".join(["all", "have", *random_words(rng, n % 30)]))
        for n in range(600)
    ]
    sets = [(doc_id, brute_force.shingles(text, 2)) for doc_id, text in rows]
    doc_freq = Counter(shingle for _, shingle_set in sets for shingle in shingle_set)
    expected = {}
    for doc_id, shingle_set in sets:
        counts = [
            1,
            len(shingle_set),
            sum(doc_freq[shingle] == 1 for shingle in shingle_set),
        ]
        expected[doc_id] = np.add(expected.get(doc_id, 0), counts).tolist()
    texts_df = spark.createDataFrame(rows, "id LONG, text STRING")
    result = shingles.count_exclusive_shingles(texts_df, 2, fold_bytes=100)
    assert row_multiset(result) == Counter(
        (doc_id, *counts) for doc_id, counts in expected.items()
    )
    assert result.rdd.getNumPartitions() == 3


def test_keeps_one_unmodified_row_per_component(spark):
    docs = documents(spark, make_edge_case_rows())
    result = drop_near_duplicates(docs, 3, 90)
    assert result.columns == docs.columns
    expected_ids = [1, 2, 2, 3, 4, 6, 7, 8, 9, 11, 12, 14, 15, None, -17, 18]
    assert row_multiset(result, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )
    assert_extra_columns_preserved(result)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_labels_long_chains_with_minimum_node_id(spark):
    nodes = random.Random(3).sample(range(5000), 5000)
    chains = [nodes[:3000], nodes[3000:]]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)]
    labels = label_components(
        spark.createDataFrame(edges, "a LONG, b LONG").repartition(5)
    )
    assert dict(labels.rows.collect()) == {
        node: min_node
        for chain in chains
        for min_node in [min(chain)]
        for node in chain
    }

"""Test the gradients and held-out predictions of the language and toxicity classifiers.

The languages and insults, including misspellings, are synthetic test data.
"""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcast.llm import learning
from starcast.llm.language_id import ByteNetwork, LanguageIdentifier, NetworkParams
from starcast.llm.learning import balanced_sample, softmax, train_in_shards
from starcast.llm.toxicity import (
    SubwordNetwork,
    SubwordParams,
    ToxicityClassifier,
    subword_hashes,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    documents,
    random_words,
    with_conflicting_columns,
)

# The first two languages share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "ka": ["ka", "ri", "to"],
    "ak": ["akk", "irr", "ott"],
    "zh": ["жа", "ри", "é"],
}
INSULTS = ["blockheaded", "nincompoop", "dunderhead"]


def assert_gradients_match(weights, gradients, logits_fn, labels):
    def compute_loss():
        return -np.log(softmax(logits_fn())[np.arange(len(labels)), labels]).mean()

    rng = np.random.default_rng(0)
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape) * (gradients[name] != 0)
        base_loss = compute_loss()
        values += step
        assert np.abs(gradients[name]).sum() > 0
        assert compute_loss() - base_loss == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-2
        )
        values -= step


def random_text(rng, lang, n_words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def random_comment(rng, insults, n_words=60):
    words = random_words(rng, n_words) + insults
    rng.shuffle(words)
    return " ".join(words)


def make_labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id LONG, toxic INT")
    )


def test_balanced_sample_is_bounded_and_keeps_rare_classes(spark):
    label = (
        F.when(F.col("id") < 30, "rare")
        .when(F.col("id") < 9000, "common")
        .alias("label")
    )
    df = spark.range(10_000).select(F.col("id").alias("doc_id"), label)
    counts = row_multiset(balanced_sample(df, 500), "label")
    assert (
        430 < counts.total() <= 500 and counts["rare",] >= 27 and (None,) not in counts
    )
    assert row_multiset(balanced_sample(df.repartition(7), 500)) == row_multiset(
        balanced_sample(df, 500)
    )


def test_each_example_is_assigned_to_exactly_one_shard(spark, monkeypatch):
    def train(weights, shard):
        weights["seen"][shard["doc_id"].to_numpy()] += 1
        weights["own"][:] = len(shard)

    monkeypatch.setattr(learning, "SHARD_BYTES", 100)
    examples = spark.range(100).selectExpr(
        "id AS doc_id", "0 AS label", "'text' AS text"
    )
    trained = train_in_shards(
        examples, {"seen": np.zeros(100), "own": np.zeros(1)}, train
    )
    assert set(trained["seen"]) == {1, 1 / 4} and trained["own"] == 100 / 4


def test_byte_network_matches_reference_implementation():
    params = NetworkParams(window=6, filters_per_width=2)
    network = ByteNetwork.untrained(params, n_classes=3)
    weights = network.weights
    text = "fifteen bytes é".encode()

    def score_window(window):
        vectors = weights["embedding"][[*window, *[256] * 10]]
        max_pooled = [
            max(
                vectors[pos : pos + width].ravel() @ kernel[: 8 * width]
                for pos in range(params.window)
            )
            for width, kernel in zip(np.repeat(params.widths, 2), weights["filters"].T)
        ]
        return len(window) * softmax(np.maximum([max_pooled], 0) @ weights["output"])

    expected = sum(
        score_window(text[pos : pos + 6]) for pos in range(0, len(text), 6)
    ) / len(text)
    assert np.allclose(network.probabilities(pa.array([text])), expected)


def test_training_uses_text_from_entire_document():
    params = NetworkParams(window=8, n_steps=1)

    def train_embedding(text):
        network = ByteNetwork.untrained(params, n_classes=2)
        network.train(pa.array([text]), np.array([1]))
        return network.weights["embedding"][ord("z")]

    baseline = train_embedding(b"a" * 4000)
    for start in range(0, 4000, 200):
        assert not np.array_equal(
            train_embedding(b"a" * start + b"z" * 8 + b"a" * (3992 - start)), baseline
        )


def test_language_ties_are_broken_alphabetically(spark):
    network = ByteNetwork.untrained(NetworkParams(), n_classes=2)
    network.weights["output"][:] = 0
    result = LanguageIdentifier(("ak", "ka"), network).predict(
        documents(spark, [(1, "kari")])
    )
    assert row_multiset(result, "lang_pred", "score") == {("ak", 0.5): 1}


def test_byte_network_gradients():
    network = ByteNetwork.untrained(NetworkParams(window=12), n_classes=3)
    network = replace(
        network, weights={k: v.astype(float) for k, v in network.weights.items()}
    )
    windows = np.random.default_rng(1).integers(257, size=(16, 6))
    labels = np.arange(6) % 3
    gradients = network.gradients(windows, labels)
    assert_gradients_match(
        network.weights, gradients, lambda: network.logits(windows), labels
    )


def test_predicts_language_of_unseen_and_edge_case_texts(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, lang, 30), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    rows += [
        (None, "kari", "ka"),
        (1, None, "xx"),
        (2, "12", "yy"),
        (3, "kari", None),
        rows[0],
    ]
    train_df = documents(spark, rows, ", lang STRING")
    model = LanguageIdentifier.fit(train_df, NetworkParams(n_steps=200))
    assert model.languages == ("ak", "ka", "zh")

    test_rows = [
        (n, random_text(rng, lang, 1 + n), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    test_rows += [(None, text, "und") for text in (None, None, "", " 12 ?! 😀")]
    test_rows += [
        (-1, random_text(rng, "ka", 5000) + " " + random_text(rng, "ak", 40_000), "ak")
    ]
    test_df = documents(spark, test_rows, ", truth STRING").withColumn(
        "score", F.lit("stale")
    )
    result = model.predict(test_df)
    assert all(
        label == predicted
        for label, predicted in row_multiset(result, "truth", "lang_pred")
    )
    assert all(
        (lang == "und") == (s == 0) and s <= 1
        for lang, s in row_multiset(result, "truth", "score")
    )
    assert result.count() == len(test_rows)
    assert_extra_columns_preserved(result)
    assert model.predict(documents(spark, [])).collect() == []


def test_predicts_undetermined_language_without_training_examples(spark):
    model = LanguageIdentifier.fit(documents(spark, [], ", lang STRING"))
    result = model.predict(documents(spark, [(1, "kari")]))
    assert row_multiset(result, "lang_pred", "score") == {("und", 0): 1}


def test_subwords_are_character_ngrams_of_normalized_word():
    hashes, sizes = subword_hashes(
        pa.array(["Émus!", "émus", "emus", "a", "?"]), (3, 5)
    )
    assert sizes.tolist() == [6, 6, 6, 1, 0]
    assert hashes[:6].tolist() == hashes[6:12].tolist()
    assert len(set(hashes[6:12]) & set(hashes[12:18])) == 2


@pytest.fixture
def random_network():
    network = SubwordNetwork.untrained(SubwordParams(hash_bits=12, padding=5))
    weights = {name: values.astype(float) for name, values in network.weights.items()}
    weights["embedding"] += np.random.default_rng(1).normal(
        0, 0.01, weights["embedding"].shape
    )
    return replace(network, weights=weights)


def get_hashed_feature_indices(text, params):
    hashes, _ = subword_hashes(pa.array(text.split(), pa.string()), params.gram_sizes)
    return [int(value) % 2**64 >> (64 - params.hash_bits) for value in hashes]


def test_subword_network_matches_reference_implementation(random_network):
    texts = ["good day", "", "Bad, bad day"]
    weights = random_network.weights
    expected = []
    for text in texts:
        vectors = [
            weights["embedding"][:, n]
            for n in get_hashed_feature_indices(text, random_network.params)
        ]
        mean = np.mean(vectors + [np.zeros(4)] * 5, axis=0)
        expected.append(weights["output"] @ (1000 * mean) + weights["output_bias"])
    actual = random_network.logits(random_network.bags(pa.array(texts)))
    assert np.allclose(softmax(actual), softmax(np.array(expected)))


def test_subword_network_gradients_propagate_to_every_subword(random_network):
    texts = ["good day", "", "bad bad day", "bad"]
    labels = np.array([0, 0, 1, 1])
    network = random_network
    bags = random_network.bags(pa.array(texts))
    gradients = network.gradients(bags, labels, np.ones(4))
    assert_gradients_match(
        network.weights, gradients, lambda: network.logits(bags), labels
    )
    nonzero_indices = np.flatnonzero(gradients["embedding"].any(axis=0))
    assert set(nonzero_indices) == set(
        get_hashed_feature_indices(" ".join(texts), network.params)
    )


def test_predicts_toxicity_of_unseen_misspelled_and_edge_case_texts(spark):
    rng = random.Random(0)
    labels = [(n, int(n % 5 == 0)) for n in range(600)]
    rows = [
        (n, random_comment(rng, rng.choices(INSULTS, k=toxic * (1 + n % 3))))
        for n, toxic in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (9999, 1), labels[0]]
    docs = documents(spark, [*rows, rows[0], (None, "x"), (3, None)])
    model = ToxicityClassifier.fit(docs, make_labels(spark, labels + edge_case_labels))

    insult_variants = ["blokheaded", "NINCOMP00P!!", "dunderhed", *INSULTS]
    test_rows = [
        (1, random_comment(rng, [insult] * 2), 1) for insult in insult_variants
    ]
    test_rows += [(n, random_comment(rng, [], n), 0) for n in range(5, 100)]
    test_rows += [
        (None, text, 0) for text in (None, None, "", " ", "?!", "x" * 100_000)
    ]
    test_rows += [
        (
            -1,
            random_comment(rng, [], 50_000) + " " + random_comment(rng, INSULTS * 1000),
            1,
        )
    ]
    test_df = documents(spark, test_rows, ", truth INT").withColumn(
        "score", F.lit("stale")
    )
    result = model.predict(test_df)
    assert row_multiset(result, "truth", "predicted") == {(0, 0): 101, (1, 1): 7}
    assert all(0 <= score <= 1 for (score,) in row_multiset(result, "score"))
    assert_extra_columns_preserved(result)
    assert row_multiset(model.drop_toxic(test_df)) == row_multiset(
        test_df.filter("truth = 0")
    )
    assert model.predict(documents(spark, [])).collect() == []


def test_near_duplicate_toxic_texts_do_not_dominate_training(spark):
    rng = random.Random(1)
    labels = [(n, int(n % 5 == 0 or n >= 600)) for n in range(900)]
    duplicated_text = random_comment(rng, INSULTS[:1] * 9, 400)
    rows = [
        (n, random_comment(rng, rng.choices(INSULTS, k=2 * toxic)))
        for n, toxic in labels[:600]
    ]
    rows += [(n, f"{duplicated_text} edit{n}") for n in range(600, 900)]
    model = ToxicityClassifier.fit(documents(spark, rows), make_labels(spark, labels))

    test_rows = [(1, random_comment(rng, [insult] * 2), 1) for insult in INSULTS]
    test_rows += [
        (2, duplicated_text.replace(INSULTS[0], ""), 0),
        (3, random_comment(rng, []), 0),
    ]
    result = model.predict(documents(spark, test_rows, ", truth INT"))
    assert row_multiset(result, "truth", "predicted") == {(0, 0): 2, (1, 1): 3}


@pytest.mark.parametrize("known", [[], [(1, 0)]])
def test_predicts_non_toxic_without_toxic_examples(spark, known):
    docs = documents(spark, [(1, "text"), (2, None)])
    model = ToxicityClassifier.fit(docs, make_labels(spark, known))
    assert row_multiset(model.predict(docs), "predicted") == {(0,): 2}

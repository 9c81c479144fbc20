"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017).

Each word is represented by its character n-grams, and each text by the mean of their embeddings.
A linear softmax layer maps that mean to a score, and both layers are trained jointly. An unseen
misspelling shares most of its n-grams with the original word, so it gets a similar vector.

N-grams are hashed into a single embedding table, so no vocabulary is needed. A few abusive words
make a long text toxic, and noisy weights on the other n-grams would overwhelm that signal, so each
training step shrinks the embeddings towards zero.
"""

import itertools
import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.documents import ID, TEXT, valid_utf8_text
from starcast.llm.learning import (
    Adam,
    Weights,
    balanced_sample,
    logit_gradient,
    softmax,
    train_in_shards,
)
from starcast.llm.shingles import compute_lsh_keys
from starcast.llm.stored import store
from starcast.llm.text_arrays import (
    SLICE_BYTES,
    limit_batch_size,
    mix_hashes,
    sizes_to_offsets,
    iter_text_slices,
    split_words,
    utf8_bytes,
)
from starcast.sources.scratch import materialize

THRESHOLD = 0.5

# Scale the mean per thousand subwords, which keeps the weights on the order of one.
_GAIN = 1000

# A text has about three subwords per byte, so use smaller slices than the default.
_SLICE_BYTES = SLICE_BYTES // 2

# LSH keys per example. Examples that share any key are treated as near-duplicates.
_N_LSH_KEYS = 4


@dataclass(frozen=True)
class SubwordParams:
    """Model and training hyperparameters. Training reads at most ``max_examples`` full texts.

    Each bag is padded with ``padding`` zero vectors, so that the few subwords of a short text do
    not outweigh those of other texts.
    """

    gram_sizes: tuple[int, ...] = (3, 4, 5, 6)
    hash_bits: int = 18
    embedding_size: int = 4
    padding: int = 2000
    max_examples: int = 20_000
    n_steps: int = 150
    learning_rate: float = 0.1
    sparsity: float = 1e-4
    dropout: float = 0.15
    seed: int = 0


class SubwordBags(NamedTuple):
    """Sparse bag-of-subwords representation of texts, indexed through their distinct words.

    Text ``owners[i]`` contains word ``words[i]``, and word ``spellers[j]`` contains the subword
    with embedding index ``subwords[j]``. ``shares`` is one subword's weight in each text's mean.
    """

    shares: np.ndarray
    owners: np.ndarray
    words: np.ndarray
    n_words: int
    spellers: np.ndarray
    subwords: np.ndarray

    def means(self, per_subword: np.ndarray) -> np.ndarray:
        """Mean-pool one scalar per embedding into one value per text."""
        per_word = np.bincount(self.spellers, per_subword[self.subwords], self.n_words)
        return self.shares * np.bincount(
            self.owners, per_word[self.words], len(self.shares)
        )

    def spread(self, per_text: np.ndarray, n_embeddings: int) -> np.ndarray:
        """Apply the transpose of ``means``, mapping per-text values back to the embeddings."""
        per_word = np.bincount(
            self.words, (self.shares * per_text)[self.owners], self.n_words
        )
        return np.bincount(self.subwords, per_word[self.spellers], n_embeddings)


@dataclass(frozen=True)
class SubwordNetwork:
    """An embedding table (one embedding per column) with mean pooling and a softmax output."""

    params: SubwordParams
    weights: Weights

    @classmethod
    def untrained(cls, params: SubwordParams) -> "SubwordNetwork":
        weights = {
            "embedding": np.zeros((params.embedding_size, 2**params.hash_bits)),
            "output": np.random.default_rng(params.seed).normal(
                0, 0.1, (2, params.embedding_size)
            ),
            "output_bias": np.array([1.0, -1.0]),
        }
        return cls(
            params,
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    def bags(self, texts: pa.Array) -> SubwordBags:
        """Build the bag of hashed subwords for each text."""
        vocab, words, n_words = split_words(texts)
        hashes, sizes = subword_hashes(vocab, self.params.gram_sizes)
        buckets = hashes.view(np.uint64) >> np.uint64(64 - self.params.hash_bits)
        row_idx, word_idx = (
            np.arange(len(n), dtype=np.int32).repeat(n) for n in (n_words, sizes)
        )
        bag_sizes = np.bincount(row_idx, sizes[words], len(texts)) + self.params.padding
        scales = _GAIN / np.maximum(bag_sizes, 1)
        return SubwordBags(
            scales, row_idx, words, len(vocab), word_idx, buckets.astype(np.int32)
        )

    def logits(self, bags: SubwordBags, mask: np.ndarray | float = 1.0) -> np.ndarray:
        """Return the class logits of each text, scaling embeddings by the dropout ``mask``."""
        # Both layers are linear and the two classes differ along a single direction, so projecting
        # onto it before pooling gives the same softmax with less computation.
        margins = bags.means(self._direction @ self.weights["embedding"] * mask)
        return np.outer(margins, [0, 1]) + self.weights["output_bias"]

    def gradients(
        self,
        bags: SubwordBags,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        mask: np.ndarray | float = 1.0,
    ) -> Weights:
        """Return the gradients of the weighted mean cross-entropy with respect to both layers."""
        embedding = self.weights["embedding"]
        d_logits = (
            logit_gradient(self.logits(bags, mask), labels) * sample_weights[:, None]
        )
        d_margins = (
            bags.spread(d_logits[:, 1], embedding.shape[1]).astype(embedding.dtype)
            * mask
        )
        return {
            "embedding": np.outer(self._direction, d_margins),
            "output": np.outer([-1, 1], embedding @ d_margins),
            "output_bias": d_logits.sum(axis=0),
        }

    def train(
        self, texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        """Fit both layers to labelled texts.

        A penalty on each embedding's norm suppresses uninformative subwords. Subword dropout
        simulates misspellings and spreads a word's signal across all of its subwords.
        """
        params = self.params
        weights = self.weights
        rng = np.random.default_rng(self.params.seed)
        n_batches = min(len(texts), math.ceil(texts.nbytes / _SLICE_BYTES))
        splits = np.array_split(rng.permutation(len(texts)), n_batches)
        sample_weights = sample_weights / sample_weights.mean()
        batches = [
            (self.bags(texts.take(idx)), labels[idx], sample_weights[idx])
            for idx in splits
        ]

        optimizer = Adam(weights, params.learning_rate, params.n_steps)
        for batch in itertools.islice(itertools.cycle(batches), params.n_steps):
            keep_mask = rng.random(2**params.hash_bits, np.float32) >= params.dropout
            gradients = self.gradients(
                *batch, keep_mask / np.float32(1 - params.dropout)
            )
            gradients["output"] += params.sparsity * weights["output"]
            optimizer.descend(gradients, shrink={"embedding": params.sparsity})

    @property
    def _direction(self) -> np.ndarray:
        return self.weights["output"][1] - self.weights["output"][0]


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores documents with a trained network, using the full text as the only feature."""

    network: SubwordNetwork

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, params: SubwordParams | None = None
    ) -> "ToxicityClassifier":
        """Train on a sample of ``labels (doc_id, toxic)``, class-balanced where possible.

        Labels other than 0 and 1, null ids and labels without a document are ignored. Examples are
        deduplicated by id: an id is toxic if any of its labels is, and its lexicographically first
        text is used. With no examples, or no toxic ones, the model classifies every text as clean.
        """
        params = params or SubwordParams()
        limit_batch_size(docs.sparkSession)
        labels = labels.select(
            labels[ID].alias(ID), labels["toxic"].cast("int").alias("label")
        )
        labels = labels.filter(F.col("label").isin(0, 1)).join(
            docs.select(ID), ID, "left_semi"
        )
        labels = materialize(
            labels.groupBy(ID).agg(F.max("label").alias("label")), "labels"
        )
        sample = store(balanced_sample(labels, params.max_examples), "sample")
        examples = docs.select(docs[ID].alias(ID), valid_utf8_text(docs).alias(TEXT))
        examples = examples.join(sample.side, ID)
        examples = materialize(
            examples.groupBy(ID, "label").agg(F.min(TEXT).alias(TEXT)), "texts"
        )

        def train_shard(weights: Weights, shard: pa.Table) -> None:
            y, sample_weights = (
                shard[name].to_numpy() for name in ("label", "importance")
            )
            SubwordNetwork(params, weights).train(
                shard[TEXT].combine_chunks(), y, sample_weights
            )

        init_weights = SubwordNetwork.untrained(params).weights
        return cls(
            SubwordNetwork(
                params,
                train_in_shards(
                    _add_sample_weights(examples), init_weights, train_shard
                ),
            )
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

        A null, empty or blank text maps to the zero vector, so it gets the bias-only score. Rows
        are scored independently, so ids and duplicates have no effect. Long texts are not
        truncated, and empty input gives empty output.
        """
        score = self._score(docs)
        return docs.withColumns(
            {"score": score, "predicted": (score >= THRESHOLD).cast("int")}
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``predict`` classifies as clean, unchanged."""
        return docs.filter(self._score(docs) < THRESHOLD)

    def _score(self, docs: DataFrame) -> Column:
        network = self.network
        limit_batch_size(docs.sparkSession)

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            bags = (
                network.bags(texts[rows])
                for rows in iter_text_slices(texts, _SLICE_BYTES)
            )
            return pa.array(
                softmax(np.concatenate(list(map(network.logits, bags))))[:, 1]
            )

        return score(valid_utf8_text(docs))


def subword_hashes(
    words: pa.Array, gram_sizes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened character n-gram hashes of all words and the n-gram count per word.

    Each word is lowercased, stripped of surrounding punctuation, and space-padded on both sides.
    """
    words = pc.utf8_trim(pc.utf8_lower(words.cast(pa.string())), string.punctuation)
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    chars = utf8_bytes(padded)[0].tobytes().decode() + " " * max(gram_sizes)
    chars = np.frombuffer(chars.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(padded).to_numpy()
    offsets = sizes_to_offsets(lengths)

    ngram_hashes = []
    hashes = np.zeros(offsets[-1], np.uint64)
    for size in range(1, max(gram_sizes) + 1):
        hashes = mix_hashes(hashes + chars[size - 1 : size - 1 + len(hashes)])
        if size in gram_sizes:
            ngram_hashes.append(hashes)
    sizes = np.unique(gram_sizes)
    chars_remaining = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
    hashes = np.stack(ngram_hashes, axis=1)[chars_remaining[:, None] >= sizes]
    return hashes.view(np.int64), np.maximum(lengths[:, None] - sizes + 1, 0).sum(
        axis=1
    )


def _add_sample_weights(examples: DataFrame) -> DataFrame:
    """Add an ``importance`` weight so that a group of near-duplicates counts as one example.

    Otherwise every subword of a heavily duplicated text would appear predictive of its label.
    """

    @F.arrow_udf("array<long>")
    def lsh_keys(texts: pa.Array) -> pa.Array:
        return pa.array(
            compute_lsh_keys(texts, _N_LSH_KEYS).tolist(), pa.list_(pa.int64())
        )

    bucket_size = F.count("*").over(Window.partitionBy("label", "key"))
    sample_weights = (
        examples.select(ID, "label", lsh_keys(TEXT).alias("keys"))
        .withColumn("key", F.explode_outer("keys"))
        .withColumn("n_alike", bucket_size)
        .groupBy(ID)
        .agg((1 / F.max("n_alike")).alias("importance"))
    )
    return examples.join(store(sample_weights, "importance").side, ID)

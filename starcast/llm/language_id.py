"""Language identification with a small byte-level convolutional neural network.

The model applies a byte embedding, convolutions of several widths, max-over-time pooling and a
softmax over languages (Kim, 2014). Each text is split into fixed-length windows, which are scored
in batches, and the predictions of all its windows are averaged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import ID, TEXT, row_key, text_or_empty
from starcast.llm.learning import (
    Adam,
    Weights,
    balanced_sample,
    logit_gradient,
    softmax,
    train_in_shards,
)
from starcast.llm.stored import store
from starcast.llm.text_arrays import (
    limit_batch_size,
    concat_ranges,
    run_starts,
    iter_text_slices,
    utf8_bytes,
)
from starcast.sources.scratch import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PADDING = 256
_BATCH_WINDOWS = 64
_SHORT_CUTS = 16


@dataclass(frozen=True)
class NetworkParams:
    """Model and training hyperparameters. Training reads up to ``max_examples`` full texts."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    max_examples: int = 40_000
    n_steps: int = 1000
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN and its weights. Narrow filters are zero-padded to the maximum width."""

    params: NetworkParams
    weights: Weights

    @classmethod
    def untrained(cls, params: NetworkParams, n_classes: int) -> "ByteNetwork":
        rng = np.random.default_rng(params.seed)
        mask = _build_filter_mask(params)
        weights = {
            "embedding": rng.normal(0, 0.5, (_PADDING + 1, params.embedding_size)),
            "filters": rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            "filter_bias": np.zeros(mask.shape[1]),
            "output": rng.normal(0, 0.1, (mask.shape[1], n_classes)),
            "output_bias": np.zeros(n_classes),
        }
        return cls(
            params,
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    def train(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Train on every window of the texts, for enough full epochs to reach ``n_steps`` steps.

        Each batch is augmented with random crops of some of its windows, so that the model also
        handles short texts.
        """
        params = self.params
        rng = np.random.default_rng(self.params.seed)
        data, text_indices, starts, lengths = self._cut(texts)
        n_epochs = math.ceil(params.n_steps * _BATCH_WINDOWS / len(text_indices))
        order = np.concatenate(
            [rng.permutation(len(text_indices)) for _ in range(n_epochs)]
        )
        batches = np.array_split(order, len(order) // _BATCH_WINDOWS)
        optimiser = Adam(self.weights, params.learning_rate, len(batches))
        for batch in batches:
            crop_indices = batch[:_SHORT_CUTS]
            crop_lengths = np.minimum(
                lengths[crop_indices], rng.integers(4, params.window, _SHORT_CUTS)
            )
            crop_offsets = rng.integers(lengths[crop_indices] - crop_lengths + 1)
            windows = self._windows(
                data,
                np.append(starts[batch], starts[crop_indices] + crop_offsets),
                np.append(lengths[batch], crop_lengths),
            )
            optimiser.descend(
                self.gradients(
                    windows, labels[text_indices[np.append(batch, crop_indices)]]
                )
            )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's class probabilities as the length-weighted mean over its windows."""
        data, text_indices, starts, lengths = self._cut(texts)
        batches = (
            slice(i, i + _BATCH_WINDOWS) for i in range(0, len(starts), _BATCH_WINDOWS)
        )
        logits = [
            self.logits(self._windows(data, starts[batch], lengths[batch]))
            for batch in batches
        ]
        scores = (
            softmax(np.concatenate(logits).astype(float))
            * np.maximum(lengths, 1)[:, None]
        )
        scores = np.add.reduceat(scores, run_starts(text_indices))
        return scores / scores.sum(axis=1, keepdims=True)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the class logits for ``windows``, which holds one column of bytes per window."""
        _, feature_maps = self._convolve(windows)
        return (
            self._pool(feature_maps) @ self.weights["output"]
            + self.weights["output_bias"]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss with respect to the weights.

        Max pooling backpropagates only to each filter's argmax position.
        """
        weights = self.weights
        embedding_size = self.params.embedding_size
        patches, feature_maps = self._convolve(windows)
        pooled = self._pool(feature_maps)
        grad_logits = logit_gradient(
            pooled @ weights["output"] + weights["output_bias"], labels
        )
        grad_max = grad_logits @ weights["output"].T * (pooled > 0)

        max_positions = feature_maps.argmax(axis=0)
        columns = np.arange(len(labels))[:, None]
        grad_patches = (grad_max[:, :, None] * weights["filters"].T).reshape(
            -1, embedding_size
        )
        patch_bytes = windows[
            max_positions[:, :, None] + np.arange(max(self.params.widths)),
            columns[:, None],
        ]
        grad_embedding = [
            np.bincount(patch_bytes.ravel(), grad, _PADDING + 1)
            for grad in grad_patches.T
        ]
        grad_filters = np.einsum(
            "wft,wf->tf", patches[max_positions, columns], grad_max
        )
        return {
            "embedding": np.stack(grad_embedding, axis=1),
            "filters": grad_filters * _build_filter_mask(self.params),
            "filter_bias": grad_max.sum(axis=0),
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the concatenated text bytes and each window's text index, start and length."""
        window_size = self.params.window
        data, offsets = utf8_bytes(texts)
        n_windows = np.maximum(1, -(-np.diff(offsets) // window_size))
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + window_size * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        return (
            data,
            text_indices,
            starts,
            np.minimum(window_size, offsets[text_indices + 1] - starts),
        )

    def _windows(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        positions = np.arange(self.params.window + max(self.params.widths) - 1)[:, None]
        windows = np.full((len(positions), len(starts)), _PADDING)
        if len(data):
            np.copyto(
                windows,
                data.take(starts + positions, mode="clip"),
                where=positions < lengths,
            )
        return windows

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and feature maps, indexed by position and window."""
        ngrams = np.lib.stride_tricks.sliding_window_view(
            windows, max(self.params.widths), axis=0
        )
        patches = (
            self.weights["embedding"]
            .take(ngrams, axis=0)
            .reshape(*ngrams.shape[:2], -1)
        )
        feature_maps = patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        return patches, feature_maps.reshape(*ngrams.shape[:2], -1)

    def _pool(self, feature_maps: np.ndarray) -> np.ndarray:
        return np.maximum(feature_maps.max(axis=0) + self.weights["filter_bias"], 0)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each of its output classes."""

    languages: tuple[str, ...]
    network: ByteNetwork

    @classmethod
    def fit(
        cls, docs: DataFrame, params: NetworkParams | None = None
    ) -> "LanguageIdentifier":
        """Train on the ``lang`` and full ``text`` of at most ``params.max_examples`` rows.

        Rows with a null language or no letters are ignored, and duplicate rows count as one
        example. With no training examples, the model predicts ``und`` for every text.
        """
        params = params or NetworkParams()
        limit_batch_size(docs.sparkSession)
        labelled = docs.filter(text_or_empty(docs).rlike(_LETTER_PATTERN)).select(
            row_key(docs).alias("row"),
            docs[ID].alias(ID),
            docs["lang"].cast("string").alias("label"),
            text_or_empty(docs).cast("binary").alias(TEXT),
        )
        sample = store(
            balanced_sample(labelled.drop(TEXT), params.max_examples), "sample"
        )
        languages = sorted(
            label for (label,) in sample.rows.select("label").distinct().collect()
        )
        examples = labelled.join(sample.side, ["row", "label"], "left_semi")
        examples = materialize(
            examples.dropDuplicates(["row", "label"]).drop("row"), "texts"
        )

        def train_shard(weights: Weights, shard: pa.Table) -> None:
            labels = np.array(list(map(languages.index, shard["label"].to_pylist())))
            ByteNetwork(params, weights).train(shard[TEXT].combine_chunks(), labels)

        initial_weights = ByteNetwork.untrained(params, len(languages)).weights
        weights = train_in_shards(examples, initial_weights, train_shard)
        return cls(tuple(languages), ByteNetwork(params, weights))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score`` to every row, using only its full text.

        Null texts and texts with no letters get ``und`` with score 0. Ties are broken
        alphabetically. Long texts are not truncated, and empty input returns an empty DataFrame.
        """
        languages, network = self.languages, self.network
        if not languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        limit_batch_size(docs.sparkSession)

        @F.arrow_udf("lang STRING, score DOUBLE")
        def predict_language(texts: pa.Array) -> pa.Array:
            probs = np.concatenate(
                [
                    network.probabilities(texts[chunk])
                    for chunk in iter_text_slices(texts)
                ]
            )
            fields = [
                pa.array(languages).take(probs.argmax(axis=1)),
                pa.array(probs.max(axis=1)),
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score"])

        prediction = predict_language(text_or_empty(docs))
        has_letter = text_or_empty(docs).rlike(_LETTER_PATTERN)
        return docs.withColumns(
            {
                "lang_pred": F.when(has_letter, prediction["lang"]).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(has_letter, prediction["score"]).otherwise(0.0),
            }
        )


def _build_filter_mask(params: NetworkParams) -> np.ndarray:
    """Return a boolean mask of the inputs that fall within each filter's width."""
    positions = np.repeat(np.arange(max(params.widths)), params.embedding_size)
    return positions[:, None] < np.repeat(params.widths, params.filters_per_width)

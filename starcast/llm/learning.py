"""Shared sampling and distributed training utilities for the text classifiers."""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import ID, TEXT
from starcast.llm.text_arrays import Batches

MAX_CLASSES = 1000

# Target number of text bytes per training task.
SHARD_BYTES = 8 << 20

Weights = dict[str, np.ndarray]


def balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows with a non-null ``label``, using a hash of their id.

    Classes get equal quotas, and the unused quota of a small class is redistributed to the others.
    Rows are filtered map-side, so only about ``max_rows`` of them are ever shuffled.
    """
    df = df.filter(F.col("label").isNotNull())
    class_counts = (
        df.groupBy("label").count().orderBy("count", "label").take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} different values")
    if not class_counts:
        return df.limit(0)

    fractions, remaining = [], max_rows
    for i, (label, n_rows) in enumerate(class_counts):
        quota = min(n_rows, remaining / (len(class_counts) - i))
        fractions += [F.lit(label), F.lit(quota / n_rows)]
        remaining -= quota
    sample_key = (
        F.pmod(F.xxhash64(ID), F.lit(2**52))
        / 2**52
        / F.create_map(*fractions)[F.col("label")]
    )
    return df.filter(sample_key < 1).orderBy(sample_key).limit(max_rows)


def train_in_shards(
    examples: DataFrame, weights: Weights, train: Callable[[Weights, pa.Table], None]
) -> Weights:
    """Train on the executors, using the full ``text`` of every example in a bounded sample.

    ``train`` updates weights in place from one shard. The first shard starts from ``weights``, and
    the remaining shards train in parallel from its result. This warm start keeps the models close
    enough for parameter averaging (McDonald, Hall and Mann, 2010). The result does not depend on
    the input partitioning.
    """
    n_bytes = examples.agg(F.zeroifnull(F.sum(F.octet_length(TEXT)))).first()[0]
    n_shards = max(1, math.ceil(n_bytes / SHARD_BYTES))
    shard_id = F.pmod(F.xxhash64(ID, TEXT), F.lit(n_shards)).cast("int")
    sharded = examples.withColumn("shard", shard_id)

    def train_models(initial_weights: Weights, shard_ids: range) -> list[Weights]:
        def train_shard(batches: Batches) -> Batches:
            if batches := list(batches):
                local_weights = {
                    name: values.copy() for name, values in initial_weights.items()
                }
                sort_keys = [(name, "ascending") for name in (ID, "label", TEXT)]
                train(local_weights, pa.Table.from_batches(batches).sort_by(sort_keys))
                yield pa.record_batch(
                    {name: [values.tobytes()] for name, values in local_weights.items()}
                )

        shards_df = sharded.filter(F.col("shard").between(shard_ids[0], shard_ids[-1]))
        shards_df = shards_df.repartitionById(len(shard_ids), "shard")
        results = shards_df.mapInArrow(
            train_shard, ", ".join(f"{name} BINARY" for name in initial_weights)
        )
        return [
            {
                name: np.frombuffer(row[name], w.dtype).reshape(w.shape)
                for name, w in initial_weights.items()
            }
            for row in results.collect()
        ]

    models = train_models(weights, range(1))
    if n_shards > 1:
        models += train_models(models[0] if models else weights, range(1, n_shards))
    return {
        name: np.mean([model[name] for model in models or [weights]], 0)
        for name in weights
    }


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logit_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy loss with respect to the logits."""
    gradient = softmax(logits)
    gradient[np.arange(len(labels)), labels] -= 1
    return gradient / len(labels)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates weights in place.

    The learning rate decays linearly to 0 over ``n_steps`` steps.
    """

    def __init__(self, weights: Weights, learning_rate: float, n_steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._n_steps = n_steps
        self._step = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def descend(
        self,
        gradients: Mapping[str, np.ndarray],
        shrink: Mapping[str, float] | None = None,
    ) -> None:
        """Apply one update. ``shrink`` maps weight names to L1 penalties for soft thresholding."""
        learning_rate = self._rate * (1 - self._step / self._n_steps)
        self._step += 1
        learning_rate *= (1 - 0.99**self._step) ** 0.5 / (1 - 0.9**self._step)
        for name, gradient in gradients.items():
            values = self._weights[name]
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            step_sizes = learning_rate / (np.sqrt(self._squares[name]) + 1e-8)
            values -= step_sizes * self._means[name]
            if shrink and name in shrink:
                threshold = step_sizes * shrink[name]
                values -= np.minimum(np.maximum(values, -threshold), threshold)

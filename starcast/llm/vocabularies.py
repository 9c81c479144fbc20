"""A common interface to ``tokenizers`` and SentencePiece models, with token-to-bytes mappings."""

import itertools
import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from starcast.llm.text_arrays import binary_array, sizes_to_offsets, utf8_bytes
from starcast.llm.tokenizing import Encoder, WordCache, byte_alphabet, flatten_id_lists

# The marker SentencePiece uses to represent a space.
_PIECE_SPACE = "▁"

# Detects whether normalisation is enabled: every SentencePiece rule would change this string.
_NORMALISATION_PROBE = " A  \tﬁe\u0301 "


class Vocabulary:
    """A tokenizer that adds no special tokens and treats any in the input as plain text.

    Attributes:
        encode: Encodes a batch of texts, returning flattened token IDs and per-text token counts.
        spellings: The bytes of each token, indexed by token ID.
        lengths: The byte length of each token.
        opens_word: Whether each token starts with a space.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        token_bytes: list[bytes],
    ):
        self.encode = encode
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.opens_word = np.array([token[:1] == b" " for token in token_bytes])

    def spell(self, token_ids: np.ndarray, token_counts: np.ndarray) -> pa.Array:
        """Decode flattened token IDs into one byte string per text."""
        data, offsets = utf8_bytes(self.spellings.take(token_ids))
        return binary_array(data, offsets[sizes_to_offsets(token_counts)])


def distribute_vocabulary(spark: SparkSession, path: str) -> Callable[[], Vocabulary]:
    """Broadcast a tokenizer file from the driver and return a function that loads it in a task.

    A ``.json`` file is loaded as a byte-level ``tokenizers`` model, and any other file as a
    SentencePiece model. SentencePiece prepends a space to each text, so byte-level input gets the
    same prefix for consistency.
    """
    content = spark.sparkContext.broadcast(Path(path).read_bytes())
    loader = (
        _load_byte_level_vocabulary
        if path.endswith(".json")
        else _load_sentencepiece_vocabulary
    )
    return lambda: loader(content.value)


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text, matching what every ``Vocabulary`` encodes."""
    return pc.binary_join_element_wise("", texts.cast(pa.string()), " ")


def _load_byte_level_vocabulary(content: bytes) -> Vocabulary:
    config = json.loads(content)
    non_special_tokens = [
        token for token in config.get("added_tokens", []) if not token["special"]
    ]
    encoder = Encoder(json.dumps({**config, "added_tokens": non_special_tokens}))

    codepoint_to_byte = dict(zip(byte_alphabet().tolist(), range(256)))
    bytes_by_id = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token, token_id in config["model"]["vocab"].items()
    } | {token["id"]: token["content"].encode() for token in non_special_tokens}
    return Vocabulary(
        lambda texts: encoder.encode(with_leading_space(texts)),
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
    )


def _load_sentencepiece_vocabulary(content: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=content)

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_PIECE_SPACE, " ").encode()

    def encode_batch(texts: pa.Array) -> list[list[int]]:
        return model.encode(texts.to_pylist(), num_threads=1) if len(texts) else []

    def encode_words(words: pa.Array) -> list[list[int]]:
        """Strip each word's leading space and encode it.

        The model restores the space except on empty input, which falls back to the space token.
        """
        space_ids = [model.piece_to_id(_PIECE_SPACE)]
        return [
            ids or space_ids for ids in encode_batch(pc.utf8_slice_codeunits(words, 1))
        ]

    token_bytes = list(map(decode_token, range(model.get_piece_size())))
    if model.normalize(_NORMALISATION_PROBE) != f" {_NORMALISATION_PROBE}".replace(
        " ", _PIECE_SPACE
    ):
        return Vocabulary(
            lambda texts: flatten_id_lists(encode_batch(texts)), token_bytes
        )
    cache = WordCache(_build_word_boundary_detector(token_bytes), encode_words)
    return Vocabulary(
        lambda texts: cache.encode(with_leading_space(texts)), token_bytes
    )


def _build_word_boundary_detector(
    token_bytes: list[bytes],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that flags spaces which no token can merge with the preceding byte."""
    byte_pairs = (pair for token in token_bytes for pair in itertools.pairwise(token))
    can_split_after = np.ones(256, bool)
    can_split_after[
        [prev_byte for prev_byte, byte in byte_pairs if byte == ord(" ")]
    ] = False
    return lambda data: (data == ord(" ")) & can_split_after[np.roll(data, 1)]

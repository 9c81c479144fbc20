"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import functools
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm.documents import ID, TEXT, valid_utf8_text
from starcast.llm.text_arrays import (
    Batches,
    binary_array,
    limit_batch_size,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
    utf8_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = f"{ID} LONG, piece INT, start LONG, length LONG, ids BINARY"

# A task clears its word cache once it exceeds this many entries.
_MAX_KNOWN_WORDS = 1_000_000

# Words of Latin letters only, which the byte-level pre-tokenizer would not split further.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``max_length`` ids.

    Returns ``(doc_id, piece, start, length, ids)``. When a document is split, its first piece holds
    the remainder and all others are full. ``piece`` is zero-based, ``start`` is the piece's token
    offset in the document, and ``ids`` holds little-endian uint32 values. ``tokenizer_file`` is a
    ``tokenizers`` library file on the driver; its truncation and padding settings are ignored.

    A null or empty text yields one piece containing only ``end_id``. Every row yields its own
    pieces, including duplicates and rows with a null id.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for at least one token")
    limit_batch_size(docs.sparkSession)
    json_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = Encoder(json_bc.value)
        for batch in split_batches(batches):
            ids, sizes = encoder.encode(batch[TEXT])
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            sizes = sizes + 1
            n_pieces = -(-sizes // max_length)
            row_idx = np.repeat(np.arange(len(sizes)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            ends = sizes[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * max_length
            lengths = np.minimum(ends, max_length)
            yield pa.record_batch(
                {
                    ID: batch[ID].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(ids, sizes_to_offsets(lengths)),
                }
            )

    texts = docs.select(
        docs[ID].cast("long").alias(ID), valid_utf8_text(docs).alias(TEXT)
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


class WordCache:
    """Encodes texts exactly as a tokenizer would, caching the token ids of each distinct word.

    Args:
        word_starts: Returns a mask of the bytes before which the text can be split without
            changing its tokenization.
        encode_words: Returns the token ids of each given word.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], list[list[int]]],
    ):
        self._word_starts = word_starts
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        cache_idx = self._learn(words.dictionary)[words.indices.to_numpy()]
        sizes = self._sizes[cache_idx]
        ids = self._ids[concat_ranges(sizes_to_offsets(self._sizes)[cache_idx], sizes)]
        return ids, np.diff(
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._sizes = flatten_id_lists([])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._words) > _MAX_KNOWN_WORDS:
            self._forget()
        match_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))

        ids, sizes = flatten_id_lists(self._encode_words(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._sizes = np.append(self._ids, ids), np.append(
            self._sizes, sizes
        )
        return cache_idx


class Encoder:
    """A tokenizer wrapper that uses a word cache when splitting at word boundaries is safe."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        encode_words = functools.partial(_encode_words, self._tokenizer)
        use_cache = _splits_at_words(self._tokenizer)
        self._cache = WordCache(_word_starts, encode_words) if use_cache else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        if self._cache:
            return self._cache.encode(texts)
        return flatten_id_lists(
            [_encode_text(self._tokenizer, text) for text in texts.to_pylist()]
        )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> list[list[int]]:
    """Encode words. Plain words go directly to the model, 4x as fast as the full pipeline."""
    data, offsets = utf8_bytes(words)
    byte_chars = byte_alphabet()[data].tobytes().decode("utf-16-le")
    bounds = offsets.tolist()
    plain_mask = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    tokenize = tokenizer.model.tokenize
    return [
        (
            [token.id for token in tokenize(byte_chars[start:end])]
            if is_plain
            else _encode_text(tokenizer, data[start:end].tobytes().decode())
        )
        for start, end, is_plain in zip(bounds, bounds[1:], plain_mask.tolist())
    ]


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is byte-level and unaffected by splits at ``_word_starts``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or _word_starts(_to_byte_array(token.content)).any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes before which the byte-level pre-tokenizer splits in any context."""

    def lag(mask: np.ndarray) -> np.ndarray:
        return np.append(False, mask)[:-1]

    # Characters with UTF-8 lead byte 0xC3 are letters, except the multiply and divide signs.
    ends_accented = lag(data == 0xC3) & (data != 0x97) & (data != 0xB7)
    is_ascii_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    after_letter = lag(is_ascii_letter | ends_accented)
    after_visible = lag(((data > 0x20) & (data < 0x7F)) | ends_accented)
    is_line_feed = data == ord("\n")
    return (
        (after_visible & (is_line_feed | (data == ord(" "))))
        | (after_letter & ((data == ord(".")) | (data == ord(","))))
        | (lag(after_visible & is_line_feed) & is_ascii_letter)
    )


def byte_alphabet() -> np.ndarray:
    """Return the byte-level byte-to-Unicode table, which maps non-printable bytes above 255."""
    alphabet = np.arange(256, dtype="<u2")
    invisible = (
        (alphabet <= 0x20)
        | ((alphabet >= 0x7F) & (alphabet <= 0xA0))
        | (alphabet == 0xAD)
    )
    alphabet[invisible] = 256 + np.arange(invisible.sum())
    return alphabet


def _to_byte_array(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def flatten_id_lists(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids as one flat array, along with the length of each list."""
    ids = np.array([token for ids in id_lists for token in ids], TOKEN_ID_DTYPE)
    return ids, np.fromiter(map(len, id_lists), np.int64, len(id_lists))

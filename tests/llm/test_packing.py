"""Test that pieces match the tokenizer's token IDs and pack as tightly as sequential best fit."""

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import tokenizing
from starcast.llm.packing import assemble_sequences, pack_best_fit
from starcast.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, tokenize_into_pieces
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    documents,
    random_words,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sdAé×÷ß7中😀  \u0085\x1c",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


def assert_encoder_matches_tokenizer(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    assert sizes.tolist() == list(map(len, expected))
    assert ids.tolist() == [token for text_ids in expected for token in text_ids]


def test_per_word_encoding_matches_tokenizer(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_WORDS", 300)
    definition = Path(tokenizer_file).read_text("utf-8")
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    text_strategy = (
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text()
    )

    @settings(max_examples=500, deadline=None)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def check_batch(batch):
        assert_encoder_matches_tokenizer(encoder, tokenizer, batch)

    check_batch()


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_file):
    definition = json.loads(Path(tokenizer_file).read_text("utf-8"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(definition)
    assert_encoder_matches_tokenizer(
        Encoder(definition), Tokenizer.from_str(definition), ["a, b.\nc", ""]
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_file):
    long_text = " ".join(random_words(random.Random(0), 20_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, long_text),
        (None, "no id"),
    ]
    rows += [(6, "twice"), (6, "twice")]
    packed_df = pack_best_fit(
        tokenize_into_pieces(documents(spark, rows), tokenizer_file, 64, 0), 64
    )
    pieces = sorted(packed_df.collect(), key=lambda row: row.piece)
    brute_force.count_sequences(pieces, 64)
    assert [(p.start, p.length) for p in pieces if p.doc_id == 4] == [(0, 1), (1, 64)]
    assert [(p.start, p.length) for p in pieces if p.doc_id == 3] == [(0, 64)]

    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    restored = defaultdict(list)
    expected = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id], TOKEN_ID_DTYPE)
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert restored == expected


LENGTH_DISTRIBUTIONS = {
    "documents": lambda rng: int(rng.lognormvariate(6.3, 1)) % 2048 + 1,
    "one hot length": lambda rng: rng.choice([300, rng.randint(1, 2048)]),
    "tiny": lambda rng: rng.randint(1, 40),
    "tiny beside large": lambda rng: (
        1100 if rng.random() < 0.03 else rng.randint(1, 60)
    ),
}


@pytest.mark.parametrize("kind", LENGTH_DISTRIBUTIONS)
def test_uses_at_most_one_more_sequence_than_sequential_best_fit(
    spark, configure, kind
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(1)
    lengths = [LENGTH_DISTRIBUTIONS[kind](rng) for _ in range(3000)]
    pieces_df = spark.createDataFrame(
        [(n, "stale") for n in lengths], "length INT, offset STRING"
    )
    packed_df = pack_best_fit(with_conflicting_columns(pieces_df), 2048)
    assert row_multiset(packed_df, "length") == Counter((n,) for n in lengths)
    n_sequences = brute_force.count_sequences(packed_df.collect(), 2048)
    assert n_sequences <= brute_force.sequential_best_fit(lengths, 2048) + 1
    assert_extra_columns_preserved(packed_df)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_best_fit(spark.createDataFrame([(length,)], "length INT"), 10)


def test_empty_table(spark, tokenizer_file):
    assert (
        pack_best_fit(
            tokenize_into_pieces(documents(spark, []), tokenizer_file, 8, 0), 8
        ).count()
        == 0
    )

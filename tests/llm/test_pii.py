"""Test that pseudonymization is format-preserving, consistent, and reversible with the key.

All numbers, addresses and keys are synthetic or taken from published examples.
"""

import itertools
import random
import re
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.feistel import Feistel
from starcast.llm.pii import PiiRewriter, pseudonymize, restore
from tests.llm.corpus import assert_extra_columns_preserved, row_multiset, documents

KEY = b"a key for these tests"

VALID_PII_EXAMPLES = {
    "email": ["Jo.doe+7@mail.example.com", "éoi.34@example.com", "иван@example.com"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "ssn": ["078-05-1120"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "29/02/1984", "2/9/1984"],
    "ipv4": ["192.0.2.17"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "202 555 0143"],
}

INVALID_PII_EXAMPLES = [
    "4111111111111112",
    "41111111111111110000000",
    "DE88370400440532013000",
    "666-05-1120",
    "1985-02-29",
    "1492-10-12",
    "256.0.2.17",
    "1.2.3.4.5",
    "version 2.0, 3 of 12345",
    "a4111111111111111b",
    "@handle and a@b",
]

hide = PiiRewriter(Feistel(KEY), VALID_PII_EXAMPLES)
reveal = PiiRewriter(Feistel(KEY, backwards=True), VALID_PII_EXAMPLES)


def shape(text):
    return [(char.isdigit(), char.isupper(), char.isalnum() or char) for char in text]


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_feistel_is_invertible_permutation_without_fixed_points(size):
    permuted = [Feistel(KEY).permute(number, size, "t") for number in range(size)]
    assert sorted(permuted) == list(range(size))
    assert size == 1 or all(value != number for number, value in enumerate(permuted))
    assert [Feistel(KEY, True).permute(value, size, "t") for value in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [(k, v) for k in VALID_PII_EXAMPLES for v in VALID_PII_EXAMPLES[k]],
)
def test_pseudonym_is_different_valid_value_with_same_format(kind, value):
    text, [(detected_kind, start, length)] = hide(f"😀 ({value}).")
    pseudonym = text[start : start + length]
    assert (detected_kind, text) == (kind, f"😀 ({pseudonym}).") and pseudonym != value
    assert kind == "ipv4" or shape(pseudonym) == shape(value)
    assert reveal(pseudonym) == (value, [(kind, 0, len(value))])
    assert PiiRewriter(Feistel(KEY[::-1]), VALID_PII_EXAMPLES)(value)[0] != pseudonym


def test_pseudonyms_pass_independent_validation():
    card_digits = list(map(int, hide("4111111111111111")[0]))
    assert (
        sum(card_digits[1::2]) + sum(2 * n - 9 * (n > 4) for n in card_digits[::2])
    ) % 10 == 0
    iban = hide("DE89370400440532013000")[0]
    assert int(iban[4:] + "1314" + iban[2:4]) % 97 == 1
    assert 1900 <= date.fromisoformat(hide("1984-02-29T10:00")[0][:10]).year < 2100


@pytest.mark.parametrize("text", INVALID_PII_EXAMPLES)
def test_invalid_values_are_unchanged(text):
    assert hide(text) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    (
        (plain_card, grouped_card, _),
        (intl_phone, local_phone, *_),
        (iso_date, dotted_date, *_),
    ) = (
        [hide(value)[0] for value in VALID_PII_EXAMPLES[kind]]
        for kind in ("card", "phone", "date")
    )
    assert plain_card == extract_digits(grouped_card) and extract_digits(
        intl_phone
    ) == "1" + extract_digits(local_phone)
    assert iso_date.split("-") == dotted_date.split(".")[::-1]
    assert hide("JO.7@EXAMPLE.COM")[0].lower() == hide("jo.7@example.com")[0]


@pytest.mark.parametrize(
    "template, values",
    [
        ("{}/12/27", ["4111111111111111"]),
        ("no. 7-{}-12-27", ["4111-1111-1111-1111"]),
        ("{}/{}", ["078-05-1120", "078-05-1121"]),
        ("{}/{}", ["202-555-0143", "202-555-0144"]),
        ("{}-{}", ["01.02.1984", "03.04.1985"]),
        ("{}-{}", ["1984-02-01", "1985-04-03"]),
        ("{} 100 EUR", ["BE68 5390 0754 7034"]),
        ("{} 24 hours", ["+44 20 7946 0958"]),
        ("{} 365 days, or {} 24 hours", ["+44 20 7946 0958", "+49 30 1234567"]),
    ],
)
def test_adjacent_digits_do_not_change_pseudonym(template, values):
    text, spans = hide(template.format(*values))
    assert text == template.format(*(hide(value)[0] for value in values))
    assert len(spans) == len(values) and reveal(text)[0] == template.format(*values)


@given(
    st.sampled_from(
        [value for kind in ("card", "iban") for value in VALID_PII_EXAMPLES[kind]]
    ),
    st.from_regex(r"([0-9]{1,3}[ /,;:-]){0,3}", fullmatch=True),
    st.from_regex(r"([ /,;:-][0-9]{1,3}){0,3}", fullmatch=True),
)
def test_account_numbers_surrounded_by_digits_do_not_leak(value, prefix, suffix):
    assert value not in hide(prefix + value + suffix)[0]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *(v for values in VALID_PII_EXAMPLES.values() for v in values),
                *INVALID_PII_EXAMPLES,
                "é",
            ]
        )
    ),
    st.sampled_from([" ", ", ", "\n"]),
)
def test_round_trip(parts, separator):
    text, spans = hide(separator.join(parts))
    assert len(spans) == sum(part not in [*INVALID_PII_EXAMPLES, "é"] for part in parts)
    assert reveal(text)[0] == separator.join(parts)


def test_edge_case_rows(spark):
    long_text = "9" * 100_000 + " " + "a.b-" * 100_000 + "@ 192.0.2.17"
    rows = [
        (1, "192.0.2.17"),
        (1, "192.0.2.17"),
        (None, long_text),
        (2, None),
        (3, ""),
        (4, "clean"),
    ]
    result = pseudonymize(documents(spark, rows), KEY)
    pseudonym = hide("192.0.2.17")[0]
    expected = [
        (doc_id, text and text.replace("192.0.2.17", pseudonym))
        for doc_id, text in rows
    ]
    assert row_multiset(result, "doc_id", "text") == Counter(expected)
    assert sorted(len(row.pii_spans) for row in result.collect()) == [0, 0, 0, 1, 1, 1]
    assert row_multiset(restore(result, KEY), "doc_id", "text") == Counter(rows)
    cards_only_df = pseudonymize(documents(spark, rows), KEY, ["card"])
    assert row_multiset(cards_only_df, "doc_id", "text") == Counter(rows)
    assert_extra_columns_preserved(result)
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_rejects_short_keys_and_unknown_kinds(spark):
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymize(documents(spark, []), b"short")
    with pytest.raises(ValueError, match="unknown kinds"):
        pseudonymize(documents(spark, []), KEY, ["name"])


def test_detection_matches_brute_force_substring_scan():
    rewriter = PiiRewriter(Feistel(KEY), VALID_PII_EXAMPLES)
    rng = random.Random(0)
    fragments = [
        *itertools.chain(*VALID_PII_EXAMPLES.values()),
        *INVALID_PII_EXAMPLES[:6],
        "call",
        "EUR",
        "ref 100",
    ]

    def scan_substrings(text):
        """Return pseudonyms for the leftmost-longest, word-aligned substrings that are valid PII."""
        boundaries = [
            n for n in range(len(text) + 1) if not f" {text} "[n : n + 2].isalnum()
        ]
        pseudonyms, last_end = [], 0
        for start, end in itertools.product(boundaries, reversed(boundaries)):
            if last_end <= start < end:
                pseudonym, spans = rewriter(text[start:end])
                if [span[1:] for span in spans] == [(0, len(pseudonym))]:
                    pseudonyms.append(pseudonym)
                    last_end = end
        return pseudonyms

    for _ in range(150):
        separators = rng.choices([" ", ", ", ";", "\n", " and ", "|"], k=3)
        text = "".join(rng.choice(fragments) + separator for separator in separators)
        rewritten, spans = rewriter(text)
        assert [
            rewritten[start : start + length] for _, start, length in spans
        ] == scan_substrings(text), text

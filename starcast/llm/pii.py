"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes validation for its kind is ranked among all valid values of its format, and
a keyed Feistel network permutes that rank. A pseudonym is therefore also valid, never equals the
original, and is consistent across documents regardless of punctuation. Distinct values of a kind
never collide, so counts and joins are preserved, and the key restores the originals. No lookup
table is stored.

=======  =========================================  ===========================================
kind     validated by                               preserved
=======  =========================================  ===========================================
email    its syntax and lengths                     the domain, punctuation and case
iban     ISO 7064 check digits                      the country
card     13 to 19 digits and the Luhn check digit   the grouping
ssn      the issued US areas, groups and serials    the hyphens
date     the calendar, from 1900 to 2099            its format, and whether the day is over 12
ipv4     four octets up to 255                      nothing; the length may change
phone    8 to 15 digits after ``+``, or US format   the country code, and all punctuation
=======  =========================================  ===========================================
"""

import hashlib
import itertools
import math
import re
import string
import unicodedata
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date, timedelta
from ipaddress import IPv4Address
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import TEXT, valid_utf8_text
from starcast.llm.feistel import Feistel
from starcast.llm.text_arrays import limit_batch_size

MIN_KEY_BYTES = 16

_FIRST_DAY = date(1900, 1, 1)
_END_DAY = date(2100, 1, 1)
_SSN_AREAS = [area for area in range(1, 900) if area != 666]

# Maximum digits in a phone number, including the country code, for countries with a fixed limit.
_PHONE_DIGITS = {
    "7": 11,
    "31": 11,
    "33": 11,
    "34": 11,
    "41": 11,
    "44": 12,
    "61": 11,
    "91": 12,
}

_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, length: INT>>"


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] | None = None
) -> DataFrame:
    """Replace PII of the given kinds (all by default) in ``text`` with pseudonyms.

    Adds ``pii_spans``: the ``kind``, 0-based ``start`` and ``length`` of each pseudonym in the new
    text, in code points. Values that fail validation and all other content are unchanged. When
    values overlap, the earliest is replaced, with ties going to the longest. Null text stays null;
    null and empty texts have no spans. Rows are processed independently and never truncated, so ids
    and duplicates have no effect. Empty input gives empty output.

    The key is sent to executors in the serialized tasks and never appears in a query plan.
    """
    return _rewrite_pii(docs, Feistel(key), kinds)


def restore(
    docs: DataFrame, key: bytes, kinds: Collection[str] | None = None
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and kinds.

    The result is wrong only where a pseudonym and adjacent digits form another valid value.
    """
    return _rewrite_pii(docs, Feistel(key, backwards=True), kinds)


def derive_corpus_key(docs: DataFrame) -> bytes:
    """Derive a key from the hashes of all texts, so computing it requires the full corpus."""
    digests = docs.select(F.sha2(valid_utf8_text(docs), 256).alias("digest"))
    chunks = (
        F.conv(F.substring("digest", start, 16), 16, 10) for start in range(1, 64, 16)
    )
    sums = digests.agg(
        *(F.sum(chunk.cast("decimal(28, 0)")) for chunk in chunks)
    ).first()
    return hashlib.sha256(" ".join(map(str, sums)).encode()).digest()


def _rewrite_pii(
    docs: DataFrame, cipher: Feistel, kinds: Collection[str] | None
) -> DataFrame:
    if len(cipher.key) < MIN_KEY_BYTES:
        raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")
    rewriter = PiiRewriter(cipher, _PII_KINDS if kinds is None else kinds)
    limit_batch_size(docs.sparkSession)

    @F.arrow_udf(f"text STRING, spans {_SPANS_SCHEMA}")
    def rewrite(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]
        )
        results = [
            (None, []) if text is None else rewriter(text) for text in texts.to_pylist()
        ]
        return pa.array(
            results, pa.struct([("text", pa.string()), ("spans", pa.list_(span_type))])
        )

    # Every PII kind contains a digit or "@", so avoid sending other texts from the JVM to Python.
    result = rewrite(F.when(docs[TEXT].rlike("[0-9@]"), valid_utf8_text(docs)))
    return docs.withColumns(
        {TEXT: F.coalesce(result["text"], docs[TEXT]), "pii_spans": result["spans"]}
    )


class PiiRewriter:
    """Replaces valid PII values of the selected kinds in a single text."""

    def __init__(self, cipher: Feistel, kinds: Collection[str]):
        if unknown := set(kinds) - set(_PII_KINDS):
            raise ValueError(
                f"unknown kinds {sorted(unknown)}; known are {list(_PII_KINDS)}"
            )
        self._cipher = cipher
        self._patterns = {
            name: re.compile(kind.pattern)
            for name, kind in _PII_KINDS.items()
            if name in kinds
        }
        combined_pattern = (
            "|".join(pattern.pattern for pattern in self._patterns.values()) or "(?!)"
        )
        self._next_candidate = re.compile(
            f"(?<![0-9A-Za-z])(?:{combined_pattern})"
        ).search

    def __call__(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the rewritten text and the ``(kind, start, length)`` of each replacement in it."""
        parts = []
        spans = []
        last_end = 0
        length_delta = 0
        pos = 0
        while candidate := self._next_candidate(text, pos):
            start = candidate.start()
            pos = start + 1
            for kind, value in self._readings(
                text, start, bool(spans) and last_end == start - 1
            ):
                if pseudonym := _PII_KINDS[kind].replace(value, self._cipher):
                    parts += [text[last_end:start], pseudonym]
                    spans.append((kind, start + length_delta, len(pseudonym)))
                    length_delta += len(pseudonym) - len(value)
                    pos = last_end = start + len(value)
                    break
        return "".join([*parts, text[last_end:]]), spans

    def _readings(
        self, text: str, start: int, follows_value: bool
    ) -> Iterator[tuple[str, str]]:
        """Yield candidate ``(kind, value)`` matches at ``start``, longest first within each kind.

        A match is skipped if one of its own separators joins it to adjacent digits, unless those
        digits belong to another value.
        """
        for kind, pattern in self._patterns.items():
            match = pattern.match(text, start)
            while match:
                value, end = match[0], match.end()
                separators = (
                    "."
                    if value.isdigit()
                    else set(value) & set(_PII_KINDS[kind].continued_by)
                )
                before, after = (
                    text[max(0, start - 2) : start][::-1],
                    text[end : end + 2],
                )
                is_continued = [
                    side[1:].isdigit() and side[0] in separators
                    for side in (before, after)
                ]
                has_valid_end = not is_continued[1] or pattern.match(text, end + 1)
                if has_valid_end and (follows_value or not is_continued[0]):
                    yield kind, value
                match = pattern.match(
                    text, start, max(start, text.rfind(" ", start, end))
                )


def _permute_symbols(
    symbols: Sequence, alphabets: Sequence[Sequence], cipher: Feistel, tweak: str
) -> list:
    """Encode symbols as a mixed-radix integer (one alphabet per position), permute and decode it."""
    rank = 0
    for symbol, alphabet in zip(symbols, alphabets):
        rank = rank * len(alphabet) + alphabet.index(symbol)
    rank = cipher.permute(rank, math.prod(map(len, alphabets)), tweak)
    result = []
    for alphabet in reversed(alphabets):
        rank, index = divmod(rank, len(alphabet))
        result.append(alphabet[index])
    return result[::-1]


def _permute_text(text: str, cipher: Feistel, tweak: str) -> str:
    """Permute digits and letters within their character classes, leaving the rest unchanged."""
    return "".join(
        _permute_symbols(text, list(map(_get_alphabet, text)), cipher, tweak)
    )


def _get_alphabet(char: str) -> str:
    """Return the characters that ``char`` can map to.

    A non-ASCII letter maps to letters of the same category in its page of 128 code points. The
    categories are pinned to Unicode 3.2 so that results are stable across upgrades.
    """
    if char.isascii():
        char_classes = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
        return next((chars for chars in char_classes if char in chars), char)
    category = unicodedata.ucd_3_2_0.category
    start = ord(char) // 128 * 128
    same_category = (
        c for c in map(chr, range(start, start + 128)) if category(c) == category(char)
    )
    return "".join(same_category) if category(char) in ("Ll", "Lu", "Lo") else char


def _extract_alphanumerics(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _apply_format(symbols: str, template: str) -> str:
    """Replace the alphanumeric characters of ``template`` with ``symbols``, in order."""
    symbol_iter = iter(symbols)
    return "".join(next(symbol_iter) if char.isalnum() else char for char in template)


def _rewrite_email(value: str, cipher: Feistel) -> str | None:
    local_part, _, domain = value.partition("@")
    pseudonym = _permute_text(local_part, cipher, f"email/{domain.lower()}")
    return None if pseudonym == local_part else f"{pseudonym}@{domain}"


def _rewrite_iban(value: str, cipher: Feistel) -> str | None:
    def compute_check_digits(account: str) -> str:
        digits = "".join(str(int(char, 36)) for char in account + country + "00")
        return f"{98 - int(digits) % 97:02}"

    country, check_digits, account = (
        value[:2],
        value[2:4],
        _extract_alphanumerics(value[4:]),
    )
    if not 11 <= len(account) <= 30 or check_digits != compute_check_digits(account):
        return None
    account = _permute_text(account, cipher, f"iban/{country}")
    return _apply_format(country + compute_check_digits(account) + account, value)


def _rewrite_card(value: str, cipher: Feistel) -> str | None:
    def compute_luhn_digit(digits: str) -> str:
        weighted = map(int.__mul__, map(int, reversed(digits)), itertools.cycle((2, 1)))
        return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)

    digits = _extract_alphanumerics(value)
    if digits[-1] != compute_luhn_digit(digits[:-1]):
        return None
    digits = _permute_text(digits[:-1], cipher, "card")
    return _apply_format(digits + compute_luhn_digit(digits), value)


def _rewrite_ssn(value: str, cipher: Feistel) -> str | None:
    parts = list(map(int, value.split("-")))
    valid_ranges = (_SSN_AREAS, range(1, 100), range(1, 10_000))
    if not all(part in valid_range for part, valid_range in zip(parts, valid_ranges)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *_permute_symbols(parts, valid_ranges, cipher, "ssn")
    )


def _rewrite_date(value: str, cipher: Feistel) -> str | None:
    def get_format_flags(day: date) -> tuple[bool, ...]:
        """Return flags for the field widths and for whether the day could be read as a month."""
        return day.month < 10, day.day < 10, day.day <= 12

    def permute_date(day: date) -> date:
        days = cipher.permute(
            (day - _FIRST_DAY).days, (_END_DAY - _FIRST_DAY).days, "date"
        )
        return _FIRST_DAY + timedelta(days)

    separator = next(char for char in value if not char.isdigit())
    fields = value.split(separator)
    field_order = (
        ["year", "month", "day"] if separator == "-" else ["day", "month", "year"]
    )
    if separator == "/" and int(fields[0]) <= 12:
        field_order = ["month", "day", "year"]
    try:
        day = date(**dict(zip(field_order, map(int, fields))))
    except ValueError:
        return None
    if not _FIRST_DAY <= day < _END_DAY:
        return None
    permuted = permute_date(day)
    while get_format_flags(permuted) != get_format_flags(day):
        permuted = permute_date(permuted)
    return separator.join(
        f"{getattr(permuted, name):0{len(field)}}"
        for name, field in zip(field_order, fields)
    )


def _rewrite_ipv4(value: str, cipher: Feistel) -> str | None:
    try:
        address = IPv4Address(value)
    except ValueError:
        return None
    return str(IPv4Address(cipher.permute(int(address), 2**32, "ipv4")))


def _rewrite_phone(value: str, cipher: Feistel) -> str | None:
    digits = _extract_alphanumerics(value)
    max_digits = _PHONE_DIGITS.get(digits[:1]) or _PHONE_DIGITS.get(digits[:2], 15)
    # A short digit group after a long group that completes the phone number is an unrelated number.
    has_trailing_number = len(digits) > 11 and re.search(r"\d{4} \d\d?$", value)
    if not 8 <= len(digits) <= max_digits or has_trailing_number:
        return None
    # Country codes 1 and 7 have one digit; all others have at most three.
    prefix_length = 0 if value[0] != "+" else 1 if digits[0] in "17" else 3
    return _apply_format(
        digits[:prefix_length] + _permute_text(digits[prefix_length:], cipher, "phone"),
        value,
    )


class _PiiKind(NamedTuple):
    pattern: str
    replace: Callable[[str, Feistel], str | None]
    continued_by: str = "-./"


def _build_number_pattern(pattern: str) -> str:
    """Wrap a numeric pattern so it does not match a prefix of a longer number or word."""
    return rf"(?a:(?:{pattern})(?![0-9A-Za-z]))"


_PII_KINDS = {
    "email": _PiiKind(
        r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
    ),
    "iban": _PiiKind(
        _build_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
        ),
        _rewrite_iban,
    ),
    "card": _PiiKind(
        _build_number_pattern(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _rewrite_card,
        continued_by="",
    ),
    "ssn": _PiiKind(_build_number_pattern(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn),
    "date": _PiiKind(
        _build_number_pattern(r"\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d")
        + r"|(?a:\d{4}-\d\d-\d\d(?=T\d\d))",
        _rewrite_date,
    ),
    "ipv4": _PiiKind(
        r"(?a:(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?![0-9A-Za-z]|\.\d))", _rewrite_ipv4
    ),
    "phone": _PiiKind(
        _build_number_pattern(
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\d{3} \d{3} \d{4}"
            r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ .-]?\(?\d\)?){6,13}\d"
        ),
        _rewrite_phone,
    ),
}

"""Classify URLs by site rules, falling back to keyword matching when no rule applies.

An Aho-Corasick automaton finds all terms of a weighted vocabulary in a single pass over a URL.
One strict term is enough to block the URL. Soft terms are ambiguous on their own, so blocking
requires several distinct matches.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.site_rules import ALLOW, BLOCK, Rules, apply_rules

# Terms that indicate adult or piracy sites and have no benign use in a URL.
STRICT_TERMS = tuple("""
    blowjob bukkake camgirl camgirls camsex cumshot gangbang handjob hentai keygen keygens livesex
    porn porno pornos pornstar pornstars sexcam sexcams sexchat sextape upskirt warez xxx
    """.split())

# Terms common on adult, piracy, gambling, pharmacy and loan sites that also occur on benign ones.
# Weights: 1.5 if rarely benign, 1 if often benign, and 0.5 for generic advertising terms.
_SOFT_TERMS_BY_WEIGHT = {
    1.5: """
        baccarat bdsm casino casinos cialis erotic erotica escort escorts fetish levitra milf nsfw
        nude nudes nulled payday pills pokies sportsbook striptease swingers topless viagra
        """,
    1.0: """
        adult betting blackjack bookmaker crack cracked gambling hookup jackpot lottery naked
        poker replica roulette serials sex sexy slots steroids torrent torrents uncensored wager
        webcam webcams
        """,
    0.5: "bet bonus cash cheap dating discount download free instant loan loans odds spins",
}
SOFT_TERMS = {
    term: weight
    for weight, terms in _SOFT_TERMS_BY_WEIGHT.items()
    for term in terms.split()
}
SOFT_WEIGHT_THRESHOLD = 2.0

_HIT_COLUMN_TYPES = {"n_strict": "INT", "n_soft": "INT", "soft_weight": "DOUBLE"}


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase blocklist terms.

    Two or more distinct soft terms block a URL if their total weight is at least ``soft_limit``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_limit: float = SOFT_WEIGHT_THRESHOLD

    @classmethod
    def from_table(
        cls,
        terms_df: DataFrame,
        soft_limit: float = SOFT_WEIGHT_THRESHOLD,
        max_bytes: int = 4 << 20,
    ) -> "Vocabulary":
        """Build a vocabulary from ``(term, weight)`` rows, where a null weight marks a strict term.

        Terms are lowercased, and null or empty terms are dropped. Duplicates keep the highest
        weight, with strict taking precedence. Every task holds the full automaton in memory, so
        this raises ``ValueError`` if the total size of the terms exceeds ``max_bytes``.
        """
        term_col = F.col("term")
        strict_weight = float("inf")
        max_weight = F.max(
            F.coalesce(F.col("weight").cast("double"), F.lit(strict_weight))
        )
        terms_df = (
            terms_df.where(term_col != "")
            .groupBy(F.lower(term_col).alias("term"))
            .agg(max_weight)
        )
        n_bytes = terms_df.agg(F.zeroifnull(F.sum(F.octet_length(term_col)))).first()[0]
        if n_bytes > max_bytes:
            raise ValueError(
                f"the terms take {n_bytes} bytes, but max_bytes is {max_bytes}"
            )
        rows = sorted(terms_df.collect())
        soft_terms = {term: weight for term, weight in rows if weight != strict_weight}
        return cls(
            tuple(term for term, _ in rows if term not in soft_terms),
            soft_terms,
            soft_limit,
        )


def classify_urls(
    pages_df: DataFrame, rules: Rules = (), vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule`` and ``verdict`` columns.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path continues up to ``?`` or ``#``. Rules may be a list or a table of any size and are applied
    by ``apply_rules``. If no rule matches, the vocabulary determines the verdict. Distinct term
    matches in the percent-decoded URL are reported as ``n_strict``, ``n_soft`` and ``soft_weight``.
    A term matches only if it has no adjacent letter, so ``sex`` does not match ``essex``.

    A null URL, or one without ``://``, gets an empty host and path and matches no rule. IDs are
    ignored and rows are not deduplicated. Long URLs are not truncated, and empty input produces
    empty output. Existing columns with an output name are overwritten; all others are preserved.
    """
    vocabulary = vocabulary or Vocabulary()

    @F.pandas_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _HIT_COLUMN_TYPES.items()
        )
    )
    def count_hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        term_counter = _TermCounter(vocabulary)
        for urls in batches:
            yield pd.DataFrame(map(term_counter, urls), columns=list(_HIT_COLUMN_TYPES))

    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    with_rules_df = apply_rules(
        pages_df.withColumns({"host": host, "path": path}), rules
    )

    hits = count_hits(url)
    meets_soft_limit = (F.col("n_soft") > 1) & (
        F.col("soft_weight") >= vocabulary.soft_limit
    )
    term_verdict = F.when((F.col("n_strict") > 0) | meets_soft_limit, BLOCK).otherwise(
        ALLOW
    )
    with_hits_df = with_rules_df.withColumns(
        {name: hits[name] for name in _HIT_COLUMN_TYPES}
    )
    return with_hits_df.withColumn("verdict", F.coalesce("verdict", term_verdict))


class _TermCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._strict = set(vocabulary.strict)
        self._weights = vocabulary.soft
        self._automaton = ahocorasick.Automaton()
        for term in (*vocabulary.strict, *vocabulary.soft):
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def __call__(self, url: str) -> tuple[int, int, float]:
        terms = self._terms_in(unquote(url).lower())
        strict = terms & self._strict
        soft = terms - self._strict
        return (
            len(strict),
            len(soft),
            float(sum(self._weights[term] for term in sorted(soft))),
        )

    def _terms_in(self, url: str) -> set[str]:
        if not len(self._automaton):
            return set()
        padded = f" {url} "
        return {
            term
            for end, term in self._automaton.iter(padded, 1, len(padded) - 1)
            if not padded[end - len(term)].isalpha() and not padded[end + 1].isalpha()
        }

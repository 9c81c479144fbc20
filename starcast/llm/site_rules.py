"""Allow and block rules for hosts and paths, matched in the JVM.

Short rule lists are evaluated as an inline expression, without a shuffle. Rule tables of any size
are joined instead: each distinct URL looks up only the host suffixes and path prefixes whose length
matches some rule. This avoids a per-host cross join, even with a million rules or a billion pages.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.stored import store
from starcast.operators.skew import look_up
from starcast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict STRING, host STRING, path STRING"

# Longer lists would produce an expression too large to compile, so they use the join instead.
_MAX_INLINE_RULES = 32


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"a rule needs a host and must {ALLOW} or {BLOCK} it: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


Rules = Sequence[Rule] | DataFrame


def apply_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Set ``rule`` and ``verdict`` by matching the non-null ``host`` and ``path`` against rules.

    Both are null if no rule matches. The longest match wins, with ties broken by the longer host
    and then in favor of blocking. A rules DataFrame has the columns of ``Rule`` and may contain
    duplicates. A null rule path defaults to ``/``, and a rule without a host or a valid verdict
    raises ``ValueError``.
    """
    if isinstance(rules, DataFrame):
        return _apply_rules_by_join(pages, rules)
    if len(rules) > _MAX_INLINE_RULES:
        rules_df = pages.sparkSession.createDataFrame(
            list(map(astuple, rules)), RULE_SCHEMA
        )
        return _apply_rules_by_join(pages, rules_df)

    def rank_if_matched(rule: Rule) -> Column:
        matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        rank = _rule_precedence(*map(F.lit, astuple(rule)))
        return F.when(matches_host & F.col("path").startswith(rule.path), rank)

    null_rank = F.when(F.lit(False), _rule_precedence(*[F.lit("")] * 3))
    best_rank = F.array_max(F.array(null_rank, *map(rank_if_matched, rules)))
    return _decode_matched_rule(pages.withColumn("rule", best_rank))


def _apply_rules_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    host = F.col("host")
    path = F.col("path")
    rules = rules.select(verdict, host, F.coalesce(path, F.lit("/")).alias("path"))
    is_valid = F.coalesce(verdict.isin(ALLOW, BLOCK) & (host != ""), F.lit(False))
    n_invalid, max_depth = rules.agg(
        F.count_if(~is_valid), F.max(_count_host_labels(host))
    ).first()
    if n_invalid:
        raise ValueError(
            f"a rule needs a host and must {ALLOW} or {BLOCK} it; {n_invalid} do not"
        )

    # Path lengths are deduplicated per host, so the set size is bounded by its longest rule.
    path_lengths = rules.groupBy(_hash_join_key(host).alias("domain_key"))
    path_lengths = path_lengths.agg(F.collect_set(F.length(path)).alias("lengths"))
    ranks = rules.groupBy(_hash_join_key(host, path).alias("rule_key"))
    ranks = store(
        ranks.agg(F.max(_rule_precedence(verdict, host, path)).alias("rule")), "rules"
    )

    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels(host), F.lit(max_depth or 1))
    )
    domains = (
        pages.select(host, path)
        .distinct()
        .withColumn("depth", F.explode(depths))
        .withColumn("domain", F.expr("substring_index(host, '.', -depth)"))
        .withColumn("domain_key", _hash_join_key(F.col("domain")))
    )
    candidates = (
        look_up(domains, ("domain_key", materialize(path_lengths, "rule-lengths")))
        .withColumn(
            "length", F.explode(F.filter("lengths", lambda n: n <= F.length(path)))
        )
        .select(
            _hash_join_key(host, path).alias("address"),
            _hash_join_key(F.col("domain"), F.left(path, "length")).alias("rule_key"),
        )
    )
    matches = ranks.look_up(candidates, "rule_key", "inner")
    # Reuse the ``verdict`` column for the URL join key, since it is overwritten afterwards anyway.
    best = matches.groupBy(F.col("address").alias("verdict")).agg(
        F.max("rule").alias("rule")
    )
    keyed_pages = pages.drop("rule").withColumn("verdict", _hash_join_key(host, path))
    result = _decode_matched_rule(
        store(best, "best-rules").look_up(keyed_pages, "verdict")
    )
    return result.to(apply_rules(pages, ()).schema)


def _rule_precedence(verdict: Column, host: Column, path: Column) -> Column:
    """Build a precedence sort key, from which the rule can be recovered given a matching page."""
    return F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        (verdict == BLOCK).alias("blocks"),
    )


def _decode_matched_rule(pages: DataFrame) -> DataFrame:
    """Replace the precedence struct in ``rule`` with the rule's name, and set ``verdict``."""
    rank = F.col("rule")
    host = F.right("host", rank["host_length"])
    path = F.left("path", rank["length"] - rank["host_length"])
    verdict = F.when(rank["blocks"], BLOCK).when(rank.isNotNull(), ALLOW)
    return pages.withColumns({"rule": F.concat(host, path), "verdict": verdict})


def _count_host_labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _hash_join_key(host: Column, *path: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.length(host), host, *path), 256).substr(1, 32)

"""Allow or block URLs by a list of host and path rules, falling back to rules mined from labels."""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from adstrata.llm.fp_growth import grow_rules
from adstrata.llm.frames import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_RULE_SCHEMA = pa.schema(
    {"tokens": pa.list_(pa.string()), "support": pa.int64(), "confidence": pa.float64()}
)


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MinedRule:
    """An association rule that blocks URLs containing all of ``tokens``.

    ``support`` is the number of matching URLs labelled unwanted, and ``confidence`` is their
    fraction of all matching labelled URLs.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float

    @property
    def name(self) -> str:
        return " ".join(self.tokens)


@dataclass(frozen=True)
class MiningConfig:
    """Support and confidence thresholds for rule mining.

    An itemset must occur in at least the fraction ``min_support`` of unwanted URLs and in at least
    ``min_count`` of them. Of all URLs containing it, at least the fraction ``min_confidence`` must
    be unwanted.
    """

    min_support: float = 0.002
    min_count: int = 20
    min_confidence: float = 0.8


def url_host(url: Column) -> Column:
    """Extract the host with A-Z lowercased, or an empty string if there is none.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without a host."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract the distinct words of a URL, prefixed with their component, like ``host:casino``."""

    def tokenize_part(group: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def mine_rules(
    labelled_df: DataFrame, config: MiningConfig = MiningConfig()
) -> list[MinedRule]:
    """Mine blocking rules from ``url`` and boolean ``unwanted`` columns, highest confidence first.

    Returns every minimal token itemset: one that meets the support and confidence thresholds while
    no proper subset does. Tokens that meet both on their own become rules, and FP-growth combines
    the remaining frequent tokens. Unlabelled rows are ignored, duplicate rows are counted, and
    empty input produces no rules.
    """
    transactions_df = materialize(
        labelled_df.filter(col("unwanted").isNotNull()).select(
            monotonically_increasing_id().alias("row"),
            url_tokens(col("url")).alias("tokens"),
            "unwanted",
        )
    )
    n_unwanted = transactions_df.filter("unwanted").count()
    min_count = max(config.min_count, math.ceil(config.min_support * n_unwanted))
    tokens_df = transactions_df.select(
        "row", explode("tokens").alias("token"), "unwanted"
    )
    frequent_df = materialize(
        _compute_support_and_confidence(tokens_df, "token", min_count)
    )
    is_confident = col("confidence") >= config.min_confidence
    minimal_rules = _collect_rules(
        frequent_df.filter(is_confident).withColumn("tokens", array("token"))
    )
    candidates_df = materialize(
        _run_fp_growth(
            tokens_df,
            frequent_df.filter(~is_confident),
            min_count,
            config.min_confidence,
        )
    )
    for [size] in sorted(candidates_df.select(F.size("tokens")).distinct().collect()):
        subset_rules = _match_rules(
            labelled_df.sparkSession,
            [rule.tokens for rule in minimal_rules],
            col("tokens"),
        )
        minimal_rules += _collect_rules(
            candidates_df.filter(F.size("tokens") == size).filter(
                F.size(subset_rules) == 0
            )
        )
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` columns for each ``url``.

    ``rule`` is the longest matching listed rule and takes precedence. Without one, the URL is
    blocked if any mined rule matches; ``mined_rule`` names the first match.

    Rows are classified independently without a shuffle, so duplicate rows, null ids and an empty
    table pass through. A URL that is null or has no ``://`` has an empty host and path and no
    tokens, and is allowed.
    """
    url = col("url")
    parsed_df = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    matched_indices = _match_rules(
        pages.sparkSession, [rule.tokens for rule in mined_rules], url_tokens(url)
    )
    mined_names = split(lit("\n".join(rule.name for rule in mined_rules)), "\n")
    listed_match = _longest_matching_rule(listed_rules)
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return parsed_df.withColumns(
        {
            "rule": listed_match["name"],
            "mined_rule": get(mined_names, array_min(matched_indices)),
        }
    ).withColumn("verdict", coalesce(listed_match["verdict"], mined_verdict))


class RuleIndex:
    """An inverted index that keys each itemset by its least frequent token."""

    def __init__(self, itemsets: Sequence[Sequence[str]]):
        token_counts = defaultdict(int)
        for tokens in itemsets:
            for token in tokens:
                token_counts[token] += 1
        self._postings = defaultdict(list)
        for index, tokens in enumerate(itemsets):
            self._postings[min(tokens, key=token_counts.get)].append(
                (index, frozenset(tokens))
            )

    def fitting(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the itemsets that are subsets of ``tokens``."""
        token_set = set(tokens)
        candidates = (
            entry for token in token_set for entry in self._postings.get(token, ())
        )
        return [index for index, itemset in candidates if itemset <= token_set]


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _longest_matching_rule(listed_rules: Sequence[ListedRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``."""
    dotted_host = concat(lit("."), "host")
    match_exprs = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def _compute_support_and_confidence(
    df: DataFrame, key: str, min_count: int
) -> DataFrame:
    """Compute ``support`` and ``confidence`` for keys in at least ``min_count`` unwanted URLs."""
    support = count_if("unwanted")
    return (
        df.groupBy(key)
        .agg(support.alias("support"), (support / count("*")).alias("confidence"))
        .filter(col("support") >= min_count)
    )


def _collect_rules(rules_df: DataFrame) -> list[MinedRule]:
    return [
        MinedRule(tuple(row.tokens), row.support, row.confidence)
        for row in rules_df.collect()
    ]


def _run_fp_growth(
    tokens_df: DataFrame,
    low_confidence_df: DataFrame,
    min_count: int,
    min_confidence: float,
) -> DataFrame:
    """Mine high-confidence itemsets, including all minimal ones, from the low-confidence tokens.

    Each URL becomes a path of its tokens in descending order of support. Identical paths are
    aggregated, and each itemset is mined from the conditional pattern base of its last token.
    """
    rows_by_support = sorted(
        low_confidence_df.select("support", "token").collect(), reverse=True
    )
    token_order = [row.token for row in rows_by_support]

    def mine_pattern_base(pattern_base: pa.Table) -> pa.Table:
        suffix = pattern_base["token"][0].as_py()
        prefixes, *counts = (
            pattern_base[name].to_pylist() for name in ("prefix", "bad", "good")
        )
        itemsets = grow_rules(
            list(zip(map(tuple, prefixes), *counts)),
            token_order,
            min_count,
            min_confidence,
        )
        rules = [
            {
                "tokens": sorted((*itemset, suffix)),
                "support": n_bad,
                "confidence": n_bad / (n_bad + n_good),
            }
            for itemset, n_bad, n_good in itemsets
        ]
        return pa.Table.from_pylist(rules, _RULE_SCHEMA)

    ranked_tokens = sort_array(collect_list(struct("support", "token")), asc=False)
    return (
        tokens_df.join(low_confidence_df, "token")
        .groupBy("row", "unwanted")
        .agg(ranked_tokens["token"].alias("path"))
        .groupBy("path")
        .agg(
            count_if("unwanted").alias("bad"), count_if(~col("unwanted")).alias("good")
        )
        .select("*", posexplode("path").alias("depth", "token"))
        .groupBy("token", F.slice("path", 1, col("depth")).alias("prefix"))
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .groupBy("token")
        .applyInArrow(
            mine_pattern_base, "tokens array<string>, support long, confidence double"
        )
    )


def _match_rules(
    spark: SparkSession, itemsets: Sequence[Sequence[str]], tokens: Column
) -> Column:
    broadcast_index = spark.sparkContext.broadcast(RuleIndex(itemsets))

    @arrow_udf("array<int>")
    def match_rules_udf(token_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_index.value.fitting, token_lists.to_pylist()),
            pa.list_(pa.int32()),
        )

    return match_rules_udf(tokens)

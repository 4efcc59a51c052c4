"""Allow or block URLs using hand-written rules, falling back to rules mined from labels.

FP-growth finds frequent token itemsets in blocked URLs. Those with enough support and confidence
become rules. Each rule is indexed by its rarest token (its anchor), so a URL is tested only
against the rules anchored on one of its own tokens.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tidemart.llm.frames import with_columns_evaluated_once, literal_frame, literal_rows
from tidemart.llm.text import ascii_lower, sanitize_text
from tidemart.operators.joins import lookup_join
from tidemart.storage.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULE_FIELDS = "anchor: string, rule: array<string>, support: long, confidence: double"

# FP-growth's cost is exponential in basket size, so long URLs are split into baskets of this size.
_BASKET_TOKENS = 9

# Host words that mark gambling, adult, pharmacy, advertising and link-farm sites.
BLOCKLIST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that a token itemset must meet to become a block rule.

    A rule has at most ``rule_tokens`` tokens and matches at least ``min_count`` blocked URLs. These
    must make up ``min_support`` of all labelled URLs and ``min_confidence`` of the rule's matches.
    """

    rule_tokens: int = 3
    min_support: float = 0.001
    min_count: int = 3
    min_confidence: float = 0.95


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return ascii_lower(regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphabetic tokens prefixed with their URL part, such as ``host:news``."""

    def tokenize_part(part: str, group: int) -> Column:
        text = lower(regexp_extract(url, _URL_PARTS_PATTERN, group))
        words = regexp_extract_all(text, lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def _with_site_rule(urls: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Add ``host``, ``path`` and the longest matching ``site_rule``; block rules win ties."""
    ordered = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r.host)
    )
    rule_array = literal_rows(
        list(map(asdict, ordered)), "verdict: string, host: string, path: string"
    )
    host, path = col("host"), col("path")

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            concat(lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    parsed = with_columns_evaluated_once(
        urls, host=url_host(col("url")), path=url_path(col("url"))
    )
    return with_columns_evaluated_once(
        parsed, site_rule=get(F.filter(rule_array, matches_url), 0)
    )


def build_seed_labels(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    blocklist: Sequence[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Build initial ``url`` and ``blocked`` labels for use before any URL has been reviewed.

    A URL is labelled blocked if a site rule blocks it or its host has a word in ``blocklist``.
    """
    urls = _with_site_rule(pages.select("url").dropna(), site_rules)
    has_blocked_word = exists(
        split("host", "[^a-z]+"), lambda word: word.isin(*blocklist)
    )
    blocked = col("site_rule.verdict").eqNullSafe("block") | has_blocked_word
    return urls.select("url", blocked.alias("blocked"))


def _match_rules(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each row to every indexed ``rule`` that is a subset of its ``tokens``."""
    postings = urls.withColumn("anchor", explode("tokens"))
    has_all_tokens = forall("rule", lambda token: array_contains("tokens", token))
    return lookup_join(postings, rule_index, ["anchor"], "inner").filter(has_all_tokens)


def _build_baskets(urls: DataFrame, rule_tokens: int) -> DataFrame:
    """Build small baskets of ``items`` so that any ``rule_tokens`` tokens of a URL share one.

    The tokens are split into chunks, and each basket combines ``rule_tokens`` chunks. Most URLs
    produce one basket. Longer URLs overcount some itemsets, so support is recomputed after mining.
    """
    chunk_size = max(1, _BASKET_TOKENS // rule_tokens)
    chunk = col("chunk")
    n_chunks = greatest(ceil(size("tokens") / chunk_size), lit(rule_tokens))
    df = urls.select(
        "tokens", lit(-1).alias("chunk"), F.slice("tokens", 1, 0).alias("items")
    )
    for remaining in range(rule_tokens, 0, -1):
        next_chunks = sequence(chunk + 1, (n_chunks - remaining).cast("int"))
        items = concat("items", F.slice("tokens", chunk * chunk_size + 1, chunk_size))
        df = df.withColumn("chunk", explode(next_chunks)).withColumn("items", items)
    return df.select("items")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that are supersets of another rule, since they match no additional URLs."""
    supersets = _match_rules(rules.select(col("rule").alias("tokens")), rules)
    redundant = supersets.filter("tokens <> rule").select(col("tokens").alias("rule"))
    return rules.join(redundant, "rule", "left_anti")


def mine_block_rules(
    labels: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine block rules from ``url`` and ``blocked`` labels.

    Returns ``rule``, ``support``, ``confidence`` and ``anchor``, with no rows if there are too few
    labels. Rows with a null are ignored, as are other columns. URLs are deduplicated and count as
    blocked if any of their rows is.
    """
    by_url = labels.select("url", "blocked").dropna().groupBy("url")
    url_labels = by_url.agg(F.max(col("blocked").cast("boolean")).alias("blocked"))
    examples = materialize(
        url_labels.withColumn("tokens", url_tokens(col("url"))), "urls"
    )
    min_count = max(
        config.min_count, math.ceil(config.min_support * examples.count()), 1
    )

    postings = examples.select("url", "blocked", explode("tokens").alias("token"))
    count_exprs = count("*").alias("seen"), count_if("blocked").alias("support")
    token_counts = postings.groupBy("token").agg(*count_exprs)
    frequent_tokens = materialize(
        token_counts.filter(col("support") >= min_count), "url-tokens"
    )
    if frequent_tokens.isEmpty():
        return literal_frame(labels.sparkSession, [], _RULE_FIELDS)
    pruned = materialize(
        lookup_join(postings, frequent_tokens, ["token"], "left_semi")
        .groupBy("url", "blocked")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .drop("url"),
        "urls",
    )

    baskets = materialize(
        _build_baskets(pruned.filter("blocked"), config.rule_tokens), "baskets"
    )
    # Subtract 0.5 so that floating-point rounding cannot raise the minimum count.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / baskets.count())
    rule_index = (
        fp_growth.fit(baskets)
        .freqItemsets.filter(size("items") <= config.rule_tokens)
        .select(sort_array("items").alias("rule"))
        .withColumn("token", explode("rule"))
        .join(frequent_tokens, "token")
        .groupBy("rule")
        .agg(F.min(struct("seen", "token"))["token"].alias("anchor"))
    )
    token_set_counts = pruned.groupBy("tokens").agg(*count_exprs)
    rules = (
        _match_rules(token_set_counts, materialize(rule_index, "url-index"))
        .groupBy("anchor", "rule")
        .agg(
            expr("sum(support) AS support"),
            expr("sum(support) / sum(seen) AS confidence"),
        )
        .filter(
            (col("support") >= min_count) & (col("confidence") >= config.min_confidence)
        )
    )
    return materialize(
        _drop_redundant_rules(materialize(rules, "url-rules")), "url-rules"
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each input row.

    The longest matching site rule takes precedence and is reported as ``rule``. Any other URL is
    blocked if a rule from :func:`mine_block_rules` matches. ``mined_rule`` and ``confidence`` then
    report the highest-confidence match, with ties broken by higher support and then by name.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. Long URLs are
    not truncated. Ids may be null or duplicated, and other columns are ignored.
    """
    urls = _with_site_rule(
        pages.select("page_id", sanitize_text("url").alias("url")), site_rules
    )
    unmatched = urls.filter(col("site_rule").isNull()).select("url").distinct()
    sort_key = struct(-col("confidence"), -col("support"), "rule", "confidence")
    best_matches = (
        _match_rules(
            with_columns_evaluated_once(unmatched, tokens=url_tokens(col("url"))),
            mined_rules,
        )
        .groupBy("url")
        .agg(F.min(sort_key).alias("mined"))
    )
    mined_verdict = when(col("mined").isNull(), "allow").otherwise("block")
    return lookup_join(urls, best_matches, ["url"]).select(
        "page_id",
        "host",
        "path",
        concat("site_rule.host", "site_rule.path").alias("rule"),
        coalesce("site_rule.verdict", mined_verdict).alias("verdict"),
        array_join("mined.rule", " ").alias("mined_rule"),
        "mined.confidence",
    )

"""URL classification using explicit allow/block rules first, then association rules mined from labelled pages."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations, islice

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from millrace.llm.rows import let, stage
from millrace.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MAX_TOKEN_CHARS = 80

# FP-growth enumerates every subset of a frequent basket, so wider baskets are mined level by level.
# This threshold does not affect the results.
_SHORT_BASKET_TOKENS = 10
_COMBINATION_BATCH_SIZE = 1 << 14

_Tokens = tuple[str, ...]


@dataclass(frozen=True)
class AssociationRule:
    """A rule predicting that a page is bad if its URL contains all of ``tokens``.

    ``support`` is the number of matching bad pages, and ``confidence`` is their share of all matching labelled pages.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: from the first ``://`` to ``/``, ``?``, ``#`` or the end. Empty if absent."""
    return translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path: from the host to ``?``, ``#`` or the end. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct host, path and query tokens, such as ``path:shop``. Very long words are MD5-hashed."""

    def tokenize_part(prefix: str, group: int) -> Column:
        def to_token(word: Column) -> Column:
            return concat(
                lit(f"{prefix}:"),
                when(F.length(word) <= _MAX_TOKEN_CHARS, word).otherwise(md5(word)),
            )

        return transform(
            regexp_extract_all(
                lower(_extract_url_part(url, group)), lit(r"\p{L}+|\p{N}+"), 0
            ),
            to_token,
        )

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    labelled: DataFrame,
    min_confidence: float = 0.8,
    min_support: float = 0.005,
    min_pages: int = 10,
    max_rule_tokens: int = 3,
) -> list[AssociationRule]:
    """Mine association rules that predict ``bad`` from ``url`` tokens, sorted by descending confidence.

    A rule has up to ``max_rule_tokens`` tokens that co-occur in at least a ``min_support`` fraction of the bad pages,
    and in at least ``min_pages`` of them. It must reach ``min_confidence`` over all labelled pages and be minimal:
    no proper subset may also be a rule. The search is exhaustive regardless of how many tokens a URL has.

    Itemsets are extended one token at a time. An itemset is not extended once it is a rule, or if it matches the
    same pages as one of its subsets, since any rule containing it would also hold with just that subset.
    Rows with a null label are ignored, a null URL has no tokens, and duplicate rows are each counted.
    """
    pages = labelled.filter(col("bad").isNotNull()).select(
        url_tokens(col("url")).alias("tokens"), "bad"
    )
    pages, bad_page_count = stage(pages, col("bad"))
    min_count = max(min_pages, min_support * bad_page_count, 1)
    rules = []
    if bad_page_count < min_count or max_rule_tokens < 1:
        return []

    def count_frequent_items(df: DataFrame, items: Column) -> list[Row]:
        grouped = df.select(explode(items).alias("held"), "bad").groupBy("held")
        return (
            grouped.agg(count_if("bad").alias("bad"), count("*"))
            .filter(col("bad") >= min_count)
            .collect()
        )

    def extract_rules(counts: list[tuple[_Tokens, int, int]]) -> dict[_Tokens, int]:
        """Add itemsets that reach ``min_confidence`` to ``rules`` and return the rest with their page counts."""
        scored = [
            (AssociationRule(tokens, support, support / total), total)
            for tokens, support, total in counts
        ]
        rules.extend(rule for rule, _ in scored if rule.confidence >= min_confidence)
        return {
            rule.tokens: total
            for rule, total in scored
            if rule.confidence < min_confidence
        }

    frontier = extract_rules(
        [
            ((token,), support, total)
            for token, support, total in count_frequent_items(pages, col("tokens"))
        ]
    )
    if len(frontier) > 1 and max_rule_tokens > 1:
        frontier_tokens = F.filter(
            "tokens", lambda token: token.isin(*chain.from_iterable(frontier))
        )
        baskets = pages.withColumn("tokens", sort_array(frontier_tokens))
        is_wide = F.size("tokens") > _SHORT_BASKET_TOKENS
        baskets, wide_bad_count = stage(
            baskets.filter(F.size("tokens") > 1), is_wide & col("bad")
        )
        # Split the threshold so that an itemset infrequent in both wide and short baskets is infrequent overall.
        min_wide_count = math.ceil(min_count / 2)
        min_short_count = math.ceil(min_count) - min(wide_bad_count, min_wide_count - 1)
        short_basket_itemsets = _mine_short_baskets(
            baskets.filter(~is_wide & col("bad")), min_short_count, max_rule_tokens
        )
        for size in range(2, max_rule_tokens + 1):
            itemsets = {
                tokens
                for tokens in short_basket_itemsets
                if len(tokens) == size and _min_subset_count(tokens, frontier)
            }
            if frontier and wide_bad_count >= min_wide_count:
                itemsets.update(
                    _mine_wide_baskets(
                        baskets.filter(is_wide), min_wide_count, size, frontier
                    )
                )
            if not (candidates := sorted(itemsets)):
                break
            counts = count_frequent_items(
                baskets,
                _match_itemsets(labelled.sparkSession, candidates, col("tokens")),
            )
            itemset_counts = (
                (candidates[itemset_id], support, total)
                for itemset_id, support, total in counts
            )
            frontier = extract_rules(
                [
                    (tokens, support, total)
                    for tokens, support, total in itemset_counts
                    if total < _min_subset_count(tokens, frontier)
                ]
            )
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def classify_urls(
    pages: DataFrame,
    explicit_rules: Mapping[str, str],
    mined_rules: Sequence[AssociationRule],
) -> DataFrame:
    """Return each row of ``pages`` as a ``page`` struct, with the ``host``, ``path`` and ``verdict`` of its ``url``.

    ``explicit_rules`` maps rules like ``example.org/shop/`` to ``allow`` or ``block``. A rule matches by path prefix
    on its host and all subdomains. The longest match sets the verdict and is returned as ``rule``, with ties going
    to the longer host. If none matches, a page is blocked when it contains every token of one of the ``mined_rules``.
    The first matching mined rule is always returned as ``mined_rule``.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Rows, including duplicates, are
    classified independently without a shuffle. Empty input produces an empty result.
    """
    if invalid_rules := [
        rule
        for rule, verdict in explicit_rules.items()
        if rule.find("/") < 1 or verdict not in (ALLOW, BLOCK)
    ]:
        raise ValueError(
            f"A listed rule is a host and a path, and its verdict is {ALLOW} or {BLOCK}: {invalid_rules}"
        )
    url = col("url")
    matches = _match_itemsets(
        pages.sparkSession, [rule.tokens for rule in mined_rules], url_tokens(url)
    )
    rule_names = split(
        lit("\n".join(" & ".join(rule.tokens) for rule in mined_rules)), "\n"
    )
    parsed = pages.select(
        struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        get(rule_names, array_min(matches)).alias("mined_rule"),
    )
    with_rule = parsed.withColumn("rule", _longest_matching_rule(explicit_rules))
    matches_block_rule = col("rule").isin(
        [rule for rule, verdict in explicit_rules.items() if verdict == BLOCK]
    )
    is_blocked = when(col("rule").isNull(), col("mined_rule").isNotNull()).otherwise(
        matches_block_rule
    )
    return with_rule.select(
        "page",
        "host",
        "path",
        "rule",
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
        "mined_rule",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def matches_rule(rule: Column) -> Column:
        def matches_host_and_path(host: Column) -> Column:
            matches_host = concat(lit("."), "host").endswith(
                concat(lit("."), lower(host))
            )
            return matches_host & col("path").startswith(
                substr(rule, F.length(host) + 1)
            )

        return let(substring_index(rule, "/", 1), matches_host_and_path)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), -rule.index("/")))
    return get(F.filter(lit(longest_first).cast("array<string>"), matches_rule), 0)


def _min_subset_count(tokens: _Tokens, frontier: Mapping[_Tokens, int]) -> int:
    """Return the minimum page count over the subsets with one token removed, or 0 if any is not in ``frontier``."""
    return min(
        frontier.get(subset, 0) for subset in combinations(tokens, len(tokens) - 1)
    )


def _mine_short_baskets(
    baskets: DataFrame, min_count: int, max_size: int
) -> list[_Tokens]:
    """Use FP-growth to find itemsets of 2 to ``max_size`` tokens that occur in at least ``min_count`` baskets."""
    if (basket_count := baskets.count()) < min_count:
        return []
    num_partitions = get_shuffle_partitions(baskets.sparkSession)
    fp_growth = FPGrowth(
        itemsCol="tokens",
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=num_partitions,
    )
    frequent_itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        F.size("items").between(2, max_size)
    )
    return [tuple(sorted(tokens)) for tokens, _ in frequent_itemsets.collect()]


def _mine_wide_baskets(
    baskets: DataFrame, min_count: int, size: int, frontier: Mapping[_Tokens, int]
) -> list[_Tokens]:
    """Find itemsets of ``size`` tokens that occur in at least ``min_count`` bad baskets.

    Every subset with one token removed must be in ``frontier`` and have a higher page count than the itemset.
    Duplicate baskets are grouped so that each is expanded only once.
    """
    frontier_prefixes = {
        tokens[:length] for tokens in frontier for length in range(1, size)
    }
    frontier_broadcast = baskets.sparkSession.sparkContext.broadcast(
        (frontier, frontier_prefixes)
    )

    def generate_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        subset_counts, prefixes = frontier_broadcast.value

        def extend_prefix(prefix: _Tokens, remaining: list[str]) -> Iterator[_Tokens]:
            for next_index, token in enumerate(remaining, 1):
                if len(extended := (*prefix, token)) == size:
                    yield extended
                elif extended in prefixes:
                    yield from extend_prefix(extended, remaining[next_index:])

        rows = (
            basket | {"tokens": tokens, "rarest_part": min_subset_count}
            for batch in batches
            for basket in batch.to_pylist()
            for tokens in extend_prefix((), sorted(basket["tokens"]))
            if (min_subset_count := _min_subset_count(tokens, subset_counts))
        )
        while chunk := list(islice(rows, _COMBINATION_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk)

    distinct_baskets = baskets.groupBy("tokens").agg(
        count_if("bad").alias("bad"), count("*").alias("seen")
    )
    repartitioned = distinct_baskets.filter(col("bad") > 0).repartition(
        get_shuffle_partitions(baskets.sparkSession), "tokens"
    )
    candidates = repartitioned.mapInArrow(
        generate_candidates,
        "tokens array<string>, bad long, seen long, rarest_part long",
    )
    counts = candidates.groupBy("tokens", "rarest_part").agg(
        F.sum("bad").alias("bad"), F.sum("seen").alias("seen")
    )
    frequent_itemsets = counts.filter(
        (col("bad") >= min_count) & (col("seen") < col("rarest_part"))
    )
    return [tuple(tokens) for (tokens,) in frequent_itemsets.select("tokens").collect()]


def _match_itemsets(
    spark: SparkSession, itemsets: Sequence[tuple[str, ...]], tokens: Column
) -> Column:
    """Return the indices of the itemsets that are subsets of ``tokens``.

    An inverted index keys each itemset by its rarest token, so a page is only checked against an itemset if it
    contains that token.
    """
    token_counts = Counter(chain.from_iterable(itemsets))
    index = defaultdict(list)
    for itemset_id, itemset in enumerate(itemsets):
        index[min(itemset, key=token_counts.get)].append(
            (itemset_id, frozenset(itemset))
        )
    index_broadcast = spark.sparkContext.broadcast(dict(index))

    @arrow_udf("array<int>")
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        postings = index_broadcast.value
        for batch in batches:
            matches = [
                [
                    itemset_id
                    for token in page_tokens
                    for itemset_id, itemset in postings.get(token, ())
                    if itemset <= page_tokens
                ]
                for page_tokens in map(frozenset, batch.to_pylist())
            ]
            yield pa.array(matches, pa.list_(pa.int32()))

    return find_matches.asNondeterministic()(tokens)

"""Test listed rules against hand-written cases, and mined rules against brute-force counts. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from millrace.llm.queries import LISTED_URL_RULES
from millrace.llm.urls import AssociationRule, classify_urls, mine_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, frame


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(frame(spark, "url string, bad boolean", rows))


def generate_labelled_urls(seed, count):
    """Yield (url, is_bad) pairs. A URL is bad if its host is spam.test or its path has both "free" and "prize"."""
    rng = random.Random(seed)
    for index in range(count):
        host = rng.choice(["news", "news", "wiki", "blog", "spam"])
        words = rng.sample(["free", "prize", "a", "b", "c"], 2)
        is_bad = host == "spam" or {*words} == {"free", "prize"}
        yield f"https://{host}.test/{words[0]}-{words[1]}/{seed}{index}", is_bad


def test_longest_matching_listed_rule_takes_precedence_over_mined_rules(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?q=/en/#top": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19/free": (
            "example.org",
            "/en/19/free",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/free": ("example.org", "/en/free", "org/", "allow"),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "x://com/de/\nhttp://org/": ("com", "/de/\nhttp://org/", "com/de/", "block"),
        "http://É.org:80/free": ("É.org:80", "/free", None, "block"),
        "http://long.test/"
        + "a/" * 50_000: ("long.test", "/" + "a/" * 50_000, None, "allow"),
        **dict.fromkeys(["example.org/es/free", "", None], ("", "", None, "allow")),
    }
    pages_df = make_labelled_urls_df(spark, [(url, None) for url in cases] * 2)
    classified_df = classify_urls(
        pages_df, LISTED_URL_RULES, [AssociationRule(("path:free",), 10, 1.0)]
    )
    assert_rows_equal(
        classified_df.select("page.url", "host", "path", "rule", "verdict"),
        [(url, *cases[url]) for url in cases] * 2,
    )


def test_mines_minimal_high_confidence_rules_that_classify_unseen_urls(spark):
    rows = [
        *generate_labelled_urls(1, 600),
        ("https://spam.test/", False),
        (None, True),
    ]
    total_counts = Counter()
    bad_counts = Counter()
    for url, is_bad in rows[:-1]:
        parts = zip(("host", "path"), url.split("/", 3)[2:])
        tokens = sorted(
            f"{kind}:{word}"
            for kind, part in parts
            for word in re.findall(r"\w+", part)
        )
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets * is_bad)
    confident_itemsets = {
        itemset
        for itemset, count in bad_counts.items()
        if count >= 10 and count / total_counts[itemset] >= 0.8
    }
    minimal_itemsets = {
        itemset
        for itemset in confident_itemsets
        if not any({*other} < {*itemset} for other in confident_itemsets)
    }
    rules = mine_rules(
        make_labelled_urls_df(spark, [*rows, *[("https://spam.test/", None)] * 500])
    )
    assert set(rules) == {
        AssociationRule(
            tokens, bad_counts[tokens], bad_counts[tokens] / total_counts[tokens]
        )
        for tokens in minimal_itemsets
    }
    assert [rule.tokens for rule in rules] == [
        ("path:free", "path:prize"),
        ("host:spam",),
    ]
    held_out_rows = list(generate_labelled_urls(2, 200))
    verdicts_df = classify_urls(
        make_labelled_urls_df(spark, held_out_rows), {}, rules
    ).select("page.url", "verdict")
    assert_rows_equal(
        verdicts_df,
        [(url, "block" if is_bad else "allow") for url, is_bad in held_out_rows],
    )


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    long_url = "https://ads.test/" + "/".join(map(str, range(900_000, 900_200)))
    rules = mine_rules(
        make_labelled_urls_df(
            spark,
            [(long_url, True)] * 100
            + [(url, False) for url, _ in generate_labelled_urls(1, 200)],
        )
    )
    assert len(rules) == 201 and rules[0] == AssociationRule(("host:ads",), 100, 1.0)
    assert (
        mine_rules(
            make_labelled_urls_df(spark, [(long_url, True), (long_url, False)] * 100)
        )
        == []
    )


@pytest.mark.parametrize("max_tokens", [3, 4])
def test_mines_all_minimal_rules_from_urls_with_many_tokens(spark, max_tokens):
    rng, filler_words, pages = random.Random(0), list("abcdefghijklmnop"), []
    for _ in range(400):
        words = {
            *rng.sample(filler_words, rng.choice([2, 13])),
            *rng.sample(["free", "prize", "x", "y", "z", "news"], 3),
        }
        pages.append(
            (
                words,
                words >= {"free", "prize"}
                or words >= {"x", "y", "z"}
                or rng.random() < 0.1,
            )
        )
    # These pairs reach the minimum support of 10 only when counts from long and short URLs are combined.
    for num_long_urls in (1, 4, 5, 9):
        pair = [f"{num_long_urls}0", f"{num_long_urls}1"]
        pages += [({*pair, *filler_words}, True)] * num_long_urls + [
            ({*pair}, True)
        ] * (10 - num_long_urls)
        pages += [({word}, False) for word in pair] * 40
    total_counts, bad_counts = Counter(), Counter()
    for words, is_bad in pages:
        tokens = ["host:test", *sorted(f"path:{word}" for word in words)]
        itemsets = [
            itemset
            for size in range(max_tokens)
            for itemset in combinations(tokens, size + 1)
        ]
        total_counts.update(itemsets)
        bad_counts.update(itemsets * is_bad)
    confident_itemsets = {
        itemset
        for itemset, count in bad_counts.items()
        if count >= 10 and count / total_counts[itemset] >= 0.8
    }
    expected = [
        AssociationRule(
            tokens, bad_counts[tokens], bad_counts[tokens] / total_counts[tokens]
        )
        for tokens in confident_itemsets
        if not any(
            subset in confident_itemsets
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )
    ]
    assert {("path:x", "path:y", "path:z"), ("path:40", "path:41")} <= {
        rule.tokens for rule in expected
    }
    rows = [
        ("https://test/" + "/".join(sorted(words)), is_bad) for words, is_bad in pages
    ]
    assert Counter(
        mine_rules(make_labelled_urls_df(spark, rows), max_rule_tokens=max_tokens)
    ) == Counter(expected)


def test_empty_input_returns_no_rules_or_verdicts_and_malformed_rule_raises(spark):
    assert (
        mine_rules(make_labelled_urls_df(spark, []))
        == mine_rules(make_labelled_urls_df(spark, [(None, True)] * 20))
        == []
    )
    assert_rows_equal(classify_urls(make_labelled_urls_df(spark, []), {}, []), [])
    with pytest.raises(ValueError, match="host and a path"):
        classify_urls(make_labelled_urls_df(spark, []), {"example.org": "block"}, [])

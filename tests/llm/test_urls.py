"""Test URL rule matching against a brute-force check of every rule on every URL."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from drawlake.llm.urls import apply_url_rules
from tests.helpers import to_counter, make_df
from tests.llm.samples import run_concurrently

RULE_SCHEMA = "host string, path string, verdict string"
HOSTS = [
    ".".join(labels)
    for size in (1, 2, 3)
    for labels in itertools.product(("a", "ab", "a-b"), repeat=size)
]
PATHS = [
    "",
    "/",
    "/x",
    "/x/",
    "/x/y",
    "/x/y/z",
    "/xy",
    "/é",
    "/\U0010ffff",
    "/\U0010ffff\U0010ffffz",
]
TARGETS = list(itertools.product(HOSTS, PATHS))
RULES = [
    (*target, ("allow", "block")[n % 2])
    for n, target in enumerate(random.Random(1).sample(TARGETS, 90))
]

EDGE_CASE_RULES = [
    ("Example.COM", "/", "block"),
    ("example.com", "/open", "allow"),
    ("example.com", "/open", "allow"),
    ("example.com", "/both", "allow"),
    ("example.com", "/both", "block"),
    ("a.example.com", "/op", "block"),
    ("example.org", None, None),
    (None, "/", "block"),
    ("", "", "block"),
]
EDGE_CASE_URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com:80/": ("example.com:80", "/", None, "allow"),
    "http://badexample.com/": ("badexample.com", "/", None, "allow"),
    "HTTP://ÄB.Example.com/Open?u=x://y/": (
        "Äb.example.com",
        "/Open",
        "example.com/",
        "block",
    ),
    "http://example.com/opens#top": (
        "example.com",
        "/opens",
        "example.com/open",
        "allow",
    ),
    "http://example.com/both": ("example.com", "/both", "example.com/both", "block"),
    "http://a.example.com/open": (
        "a.example.com",
        "/open",
        "a.example.com/op",
        "block",
    ),
    "http://example.org?/x": ("example.org", "", "example.org", "block"),
    "http://example.com/"
    + "x" * 200_000: ("example.com", "/" + "x" * 200_000, "example.com/", "block"),
}


def brute_force_verdict(host: str, path: str) -> tuple:
    matching_rules = [
        rule
        for rule in RULES
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_match = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
        default=None,
    )
    return (
        (host, path, best_match[0] + best_match[1], best_match[2])
        if best_match
        else (host, path, None, "block")
    )


def test_nested_rules_match_brute_force_across_many_ranges(spark, as_if_large):
    targets = TARGETS + [TARGETS[33]] * 200
    pages_df = make_df(
        spark, "url string", [(f"https://{host}{path}",) for host, path in targets]
    )
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, RULE_SCHEMA, RULES), default="block"
    )
    assert to_counter(verdicts_df.drop("url")) == Counter(
        brute_force_verdict(*target) for target in targets
    )


@pytest.fixture(scope="module")
def judged(spark):
    schema = (
        "url string, HOST int, key int, _salt int, _row int, _result int, `a.b` int"
    )
    pages_df = make_df(
        spark, schema, [(url, 1, 2, 3, 4, 5, 6) for url in [*EDGE_CASE_URLS] * 2]
    )
    rules_df = make_df(spark, RULE_SCHEMA, EDGE_CASE_RULES)
    return run_concurrently(
        odd=lambda: to_counter(apply_url_rules(pages_df, rules_df)),
        no_rules=lambda: to_counter(
            apply_url_rules(pages_df, rules_df.limit(0)), "rule", "verdict"
        ),
        no_pages=lambda: to_counter(apply_url_rules(pages_df.limit(0), rules_df)),
    )


def test_handles_edge_case_urls_duplicates_tied_rules_and_column_collisions(judged):
    expected = {
        (url, host, 2, 3, 4, 5, 6, *rest): 2
        for url, (host, *rest) in EDGE_CASE_URLS.items()
    }
    assert judged["odd"].result() == expected


def test_empty_inputs(judged):
    assert judged["no_rules"].result() == {(None, "allow"): 2 * len(EDGE_CASE_URLS)}
    assert not judged["no_pages"].result()

"""Test the URL rule range join against brute-force matching of every rule to every URL."""

import random

import pytest

from feedmirror.llm.recipes import URL_RULES
from feedmirror.llm.url_rules import apply_url_rules
from tests.llm.corpus import to_multiset, table, with_clashing_columns

RULE_SCHEMA = "host string, path string, verdict string"


def run_url_rules(spark, urls, rules, **options):
    pages_df = with_clashing_columns(
        table(spark, [(url,) for url in urls], "url string")
    )
    return apply_url_rules(pages_df, table(spark, rules, RULE_SCHEMA), **options)


def test_handles_edge_case_urls(spark):
    long_path = "/en/" + "x" * 200_000
    expected = [
        (
            "https://example.com/en/1?x=/y#z",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "HTTP://A.WWW.Example.COM/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?next=http://a.net/fr/", "example.com", "", None, "review"),
        ("http://É.net/fr/é\n😀", "É.net", "/fr/é\n😀", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "review"),
        ("http://net/es/", "net", "/es/", "net/es/", "block"),
        ("http://net/es/", "net", "/es/", "net/es/", "block"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("file:///en/", "", "/en/", None, "review"),
        *((url, "", "", None, "review") for url in ("example.com/en/", "", None)),
    ]
    result_df = run_url_rules(
        spark, [row[0] for row in expected], URL_RULES, default="review"
    )
    rows = result_df.select("url", "host", "path", "rule", "verdict", "key").collect()
    assert to_multiset(rows) == to_multiset((*row, "clash") for row in expected)


def test_nested_rules_spanning_many_ranges_match_brute_force(spark):
    rng = random.Random(1)

    def generate_location(max_depth):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_depth))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/😀", "/￮"], k=rng.randint(0, max_depth))
        )

    rules = [
        (*generate_location(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    locations = [generate_location(4) for _ in range(3000)]

    def find_best_rule(host, path):
        matches = [
            (h, p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(
            ((len(h + p), len(h), h + p, v) for h, p, v in matches),
            default=(0, 0, None, "allow"),
        )[2:]

    invalid_rules = [(None, "/", "block"), ("", None, "block"), ("a", "/", None)]
    result_df = run_url_rules(
        spark,
        [f"http://{host}{path}" for host, path in locations],
        rules + invalid_rules,
    )
    assert to_multiset(
        result_df.select("host", "path", "rule", "verdict").collect()
    ) == to_multiset(loc + find_best_rule(*loc) for loc in locations)


@pytest.mark.parametrize(("urls", "rules"), [([], URL_RULES), (["http://a.com/"], [])])
def test_handles_empty_urls_or_rules(spark, urls, rules):
    assert to_multiset(
        run_url_rules(spark, urls, rules).select("rule", "verdict").collect()
    ) == to_multiset([(None, "allow")] * len(urls))

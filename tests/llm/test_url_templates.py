"""Test URL rule matching against a Python reference, and template tree learning from labelled pages."""

import re

import pytest
from pyspark.sql.functions import col, lit

from lapledger.llm.queries import URL_RULES
from lapledger.llm.url_templates import TreeSettings, classify_urls, is_low_quality_page
from tests.llm.corpus import to_multiset, lower


def reference_rule_match(url):
    """Return the URL's host, path and longest matching rule."""
    host, path = (
        match.groups()
        if (match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = lower(host)
    matching_rules = (
        rule
        for rule in URL_RULES
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    )
    return host, path, max(matching_rules, key=len, default=None)


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://example.net",
        "http://example.net?x=/en/",
    ]
    urls += [
        "https://A.Example.NET/en/1?q#f",
        "https://example.net/EN/1",
        "https://myexample.net/en/",
        "x://internet/",
    ]
    urls += [
        "x://example.com/de",
        "x://example.com/de/#",
        "x://É.org/fr/\na",
        "x://a.com/?u=http://b.net/",
    ]
    urls += [
        "x://net/",
        "x://net/",
        "x://example.net:80/",
        "x://a.org/fr/" + "deep/" * 5000,
    ]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    classified = classify_urls(
        pages, lit(None).cast("boolean"), URL_RULES, TreeSettings(max_depth=2)
    )
    expected = (
        (
            url,
            *reference_rule_match(url),
            URL_RULES.get(reference_rule_match(url)[2], "allow"),
        )
        for url in urls
    )
    assert to_multiset(
        classified.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)


def test_similar_branches_merge_and_spam_templates_block_unlabelled_pages(spark):
    rows = [
        (f"x://a.example/{lang}/news/{n}.html", n % 10 == 0)
        for lang in ("en", "de", "fr")
        for n in range(40)
    ]
    rows += [
        (f"x://a.example/{lang}/tag/{n}", n % 10 > 0)
        for lang in ("en", "de", "fr")
        for n in range(20)
    ]
    rows += [(f"x://b.example/en/tag/{n}", False) for n in range(20)] + [
        ("x://b.example/lone", True)
    ]
    unlabelled = {
        "x://a.example/it/tag/777": ("a.example/*/tag/{n}", "block"),
        "x://a.example/it/news/777.html": ("a.example/*/*/{n}.html", "allow"),
        "x://a.example/de/tag/999": ("a.example/*/tag/{n}", "allow"),
        "x://b.example/en/tag/777": ("b.example/*/tag/{n}", "allow"),
        "x://b.example/other": ("b.example/*", "allow"),
        "x://c.example/123e4567-e89b-12d3-a456-426614174000": (
            "c.example/{id}",
            "allow",
        ),
    }
    pages = spark.createDataFrame(
        rows + [(url, None) for url in unlabelled], "url string, spam boolean"
    )
    classified = (
        classify_urls(pages, col("spam"), {"a.example/de/tag/9": "allow"})
        .filter("spam IS NULL")
        .collect()
    )
    assert {row.url: (row.template, row.verdict) for row in classified} == unlabelled
    host_prior = (66 + 2 * 67 / 201) / (180 + 2)
    assert max(row.purity for row in classified) == pytest.approx(
        (54 + 2 * host_prior) / (60 + 2)
    )


def test_low_quality_check_uses_visible_text(spark):
    expected = {
        "<style>#a{}#b{}#c{}</style><p class='casino'>Plain words &amp; more of them.</p>": False,
        "<p>buy### now$$$ cheap%%%</p>": True,
        "<p>READ THIS NOW</p>": True,
        "<p>The best casino in town": True,
        "": False,
        None: None,
    }
    pages = spark.createDataFrame([(html,) for html in expected], "html string")
    assert (
        dict(pages.select("html", is_low_quality_page(col("html"))).collect())
        == expected
    )


def test_detects_spam_branch_at_any_depth(spark):
    slugs = [first + second for first in "klmno" for second in "pqrstu"]
    prefixes = ["a.example/a/b/c/d/e", "b.example" + "/deep" * 200]
    rows = [
        (f"x://{prefix}/news/{slug}", False) for prefix in prefixes for slug in slugs
    ]
    rows += [
        (f"x://{prefix}/spam/{slug}", True)
        for prefix in prefixes
        for slug in slugs[:12]
    ]
    unlabelled = {
        f"x://{prefix}/spam/new": (f"{prefix}/spam/*", "block") for prefix in prefixes
    }
    unlabelled |= {
        f"x://{prefix}/news/new": (f"{prefix}/*/*", "allow") for prefix in prefixes
    }
    pages = spark.createDataFrame(
        rows + [(url, None) for url in unlabelled], "url string, spam boolean"
    )
    classified = classify_urls(pages, col("spam")).filter("spam IS NULL").collect()
    assert {row.url: (row.template, row.verdict) for row in classified} == unlabelled

"""Page verdicts against a plain lookup of every rule."""

from __future__ import annotations

import random

import pytest
from odd_rows import with_clashes

from tidewatt.llm.url_filter import RULES, judge_urls


def expected(url: str | None, rules: dict[str, str], otherwise: str = "allow") -> tuple:
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fitting = []
    for rule, verdict in rules.items():
        rule_host, _, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fitting.append((len(rule), rule, verdict))
    return (host, path, *(max(fitting)[1:] if fitting else (None, otherwise)))


def judged(spark, urls: list, rules: dict[str, str]) -> list[tuple]:
    pages = with_clashes(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    rows = judge_urls(pages, rules).orderBy("page_id").collect()
    return [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows]


ODD = [
    None, "", "example.org/es/", "://", "http://", "https://org/", "https://ORG/", "http://org", "http://example.org?x=/es/",
    "http://example.org/es", "http://example.org/es/", "http://example.org/es/?q#f", "http://a.b.Example.org/en/17",
    "http://notexample.org/es/", "http://.org/", "http://com/fr/", "http://com/de/", "http://x.com/fr/a://b/de/",
    "http://exämple.ORG/É", "http://org.com/de/\n/x", "http://user@example.org:80/es/", "http://example.org/ES/", "http://example.org//es/",
    "http://example.org/" + "long/" * 50_000,
]


def test_standing_rules(spark):
    assert judged(spark, ODD * 2, RULES) == [expected(url, RULES) for url in ODD * 2]


def test_many_rules_of_many_lengths(spark):
    random_numbers = random.Random(2)
    host = lambda: ".".join(random_numbers.choice(["a", "b", "cc", "org"]) for _ in range(random_numbers.randrange(1, 4)))
    path = lambda: "/" + "".join(random_numbers.choice("ab/") for _ in range(random_numbers.randrange(4)))
    rules = {host() + path(): random_numbers.choice(["allow", "block"]) for _ in range(300)}
    urls = [f"http://{host()}{path()}" for _ in range(1500)]
    assert judged(spark, urls, rules) == [expected(url, rules) for url in urls]


@pytest.mark.parametrize(("urls", "rules"), [([], RULES), (["http://a.org/"], {})], ids=["no pages", "no rules"])
def test_empty_inputs(spark, urls, rules):
    assert judged(spark, urls, rules) == [expected(url, rules) for url in urls]

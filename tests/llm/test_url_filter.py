"""URL verdicts against a plain reading of the rules."""

from __future__ import annotations

import re

import pytest

from riskloom.llm.storage import Scratch
from riskloom.llm.url_filter import build_cascade, judge_urls

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
URLS = [None, "", "no scheme", "http://a.net/x", "http://net/", "http://a.net", "HTTPS://WWW.Example.NET/en/1?q=/de/",
        "http://example.net/en", "http://example.com/de/2", "http://notexample.com/de/2", "http://x.org/fr/#a",
        "http://x.org/FR/", "x://y.org/fr/://z", "http://É.net/\nb", "http://example.com?de/", "://", "http:///net/"]


def _judge(url):
    rest = url.partition("://")[2] if url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, action) for action, rule in RULES
            if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("bits_per_key", [10, 1])
def test_verdicts(spark, bits_per_key):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id int, url string, rule string")
    rules = spark.createDataFrame(RULES, "action string, rule string")
    found = judge_urls(pages, rules, bits_per_key=bits_per_key).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == dict(enumerate(map(_judge, URLS)))
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).selectExpr("cast(id as string) key")
    cascade = build_cascade(universe.where("key % 7 = 0"), universe, Scratch(spark, "test"), bits_per_key=4)
    assert len(cascade.levels) > 2
    wrong = universe.select("key", cascade.contains(universe["key"]).alias("listed")).where("listed <> (key % 7 = 0)")
    assert wrong.count() == 0

"""Rules of the policy and learned ones decide as a search over all token combinations would; addresses are made up."""

import itertools
import random

import pytest

from pyspark.sql import functions as F

from tripflow.llm.url_filter import POLICY, Rule, filter_urls, mine_rules

LABELS = "url string, verdict string"


def test_policy_and_odd_addresses(spark):
    urls = ["http://WWW.Example.COM/en/1?q=/x", "https://example.com/en/", "https://a.example.com/en/b#c", "ftp://x.com", "http://com/",
            "http://b.net/es/1", "http://internet/es/1", "http://b.net/ES/1", "no address", "", None, "a://b://c/d", "http://b.com?/en/",
            "http://é.net/fr/a b\nc"]
    pages = spark.createDataFrame([(i, url, "x", 0) for i, url in enumerate(urls + urls[:1])],
                                  "page_id long, url string, host string, tokens int")
    got = [tuple(row)[1:] for row in filter_urls(pages, spark.createDataFrame([], LABELS)).orderBy("page_id").collect()]
    assert got == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("example.com", "/en/", "example.com/en/", "block"),
        ("a.example.com", "/en/b", "example.com/en/", "block"), ("x.com", "", None, "allow"), ("com", "/", "com/", "allow"),
        ("b.net", "/es/1", "net/es/", "block"), ("internet", "/es/1", None, "allow"), ("b.net", "/ES/1", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("b:", "//c/d", None, "allow"),
        ("b.com", "", None, "allow"), ("é.net", "/fr/a b\nc", "net/fr/", "block"), ("www.example.com", "/en/1", "www.example.com/en/", "allow")]
    assert filter_urls(pages.where("page_id < 0"), spark.createDataFrame([], LABELS)).count() == 0


def best_rules(rows, support, confidence):
    """Token sets that imply a verdict often enough, without those that do as well with a token fewer."""
    rules = {}
    for size in range(1, 7):
        for tokens in {part for own, _ in rows for part in itertools.combinations(sorted(own), size)}:
            matched = [verdict for own, verdict in rows if set(tokens) <= set(own)]
            for verdict in set(matched):
                both = matched.count(verdict)
                if both >= support * len(rows) and both >= confidence * len(matched):
                    rules[frozenset(tokens), verdict] = both / len(matched)
    return {rule: sure for rule, sure in rules.items()
            if not any(part < rule[0] and len(part) == len(rule[0]) - 1 and verdict == rule[1] and other >= sure for (part, verdict), other in rules.items())}


def test_learned_rules_equal_a_search_of_all_token_sets(spark):
    random.seed(2)
    words = ["bets", "news", "win", "shop", "blog"]
    urls = [f"http://{random.choice(words)}.{random.choice(words)}.org/{random.choice(words)}/{i}" for i in range(400)]
    rows = [(url, "block" if ("bets" in url and "win" in url) or random.random() < 0.1 else "allow") for url in urls]
    tokens = [({f"host {label}" for label in url.split("/")[2].split(".")} | {f"path {url.split('/')[3]}"}, verdict)
              for url, verdict in rows]
    expected = best_rules(tokens, 0.02, 0.8)
    frame = spark.createDataFrame([(sorted(own), verdict) for own, verdict in tokens], "tokens array<string>, verdict string")
    found = {(frozenset(row.tokens), row.verdict): row.confidence for row in mine_rules(frame, 0.02, 0.8).collect()}
    assert found == pytest.approx(expected) and len({verdict for _, verdict in found}) == 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([*rows, (None, "block"), ("http://a.b/c", None)], LABELS)
    judged = filter_urls(pages, labelled, policy=(Rule("allow", "blog.org", "/"),), support=0.02, addresses=1, confidence=0.8)
    for row in judged.withColumn("own", F.lit(1)).collect():
        sure = {verdict: max([s for (part, v), s in expected.items() if part <= tokens[row.page_id][0] and v == verdict], default=0)
                for verdict in ("allow", "block")}
        if row.rule is None and sure["allow"] != sure["block"]:
            assert row.verdict == max(sure, key=sure.get)
        elif row.rule:
            assert (row.rule, row.verdict) == ("blog.org/", "allow")


def test_default_policy_has_no_two_rules_alike():
    assert len({(rule.host, rule.path) for rule in POLICY}) == len(POLICY)

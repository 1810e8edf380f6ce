"""All URLs in these tests are synthetic."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from moodmill.llm.queries import URL_RULES
from moodmill.llm.urls import apply_rule_list, apply_mined_rules, mine_rules
from tests.llm.support import table, add_conflicting_columns
from tests.support import assert_rows, get_physical_plan

LABELLED_SCHEMA = "url string, verdict string"
RULES_SCHEMA = "tokens array<string>, verdict string, support double, confidence double"


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://example.org?to=/es/", "example.org", "", None, None),
        ("a://É.net/x://b.com/de/", "É.net", "/x://b.com/de/", None, None),
        (
            "http://a.com/fr/" + "x" * 99_999,
            "a.com",
            "/fr/" + "x" * 99_999,
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = table(spark, [row[:1] for row in expected], "url string")
    rules = [*URL_RULES, ("com", "/de/", "allow"), (None, "/", "block")]
    result_df = apply_rule_list(
        add_conflicting_columns(pages_df, "host", "best", "row"),
        table(spark, rules, "host string, path string, verdict string"),
    )
    assert result_df.columns == [
        "url",
        "host",
        "best",
        "row",
        "path",
        "rule",
        "verdict",
    ]
    assert_rows(result_df.drop("best", "row"), expected)
    assert "Python" not in get_physical_plan(result_df)


def tokenize_url(url: str) -> set[str]:
    host, path = url.removeprefix("://").split("/", 1)
    return {f"host:{host}", *(f"path:{word}" for word in re.findall(r"\w+", path))}


def reference_mine_rules(labelled_urls, least):
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in labelled_urls:
        tokens = tokenize_url(url)
        for itemset in (
            c for size in (1, 2, 3) for c in combinations(sorted(tokens), size)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, verdict] += 1
    confidence_by_rule = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= least
    }
    return {
        (tokens, verdict, rule_counts[tokens, verdict] / len(labelled_urls), confidence)
        for (tokens, verdict), confidence in confidence_by_rule.items()
        if confidence >= 0.95
        and all(
            confidence_by_rule.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }


@pytest.mark.parametrize("n_common", [0, 18], ids=["short", "long"])
def test_mined_rules_match_brute_force(spark, n_common):
    rng, labelled_urls = Random(0), []
    for _ in range(150):
        host = rng.choice("abc")
        words = rng.sample(["free", "casino", "news", "faq"], 2)
        is_blocked = {"free", "casino"} == set(words) or (
            host == "c" and "casino" in words
        )
        path = "/".join([*(f"w{i}" for i in range(n_common)), *words])
        labelled_urls.append((f"://{host}/{path}", "block" if is_blocked else "allow"))
    pages_df = table(
        spark, [*labelled_urls, ("://a/free/casino", None)], LABELLED_SCHEMA
    )
    rules_df = mine_rules(
        add_conflicting_columns(pages_df, "tokens", "items", "support")
    )
    actual_rules = {(tuple(tokens), *rest) for tokens, *rest in rules_df.collect()}
    assert actual_rules == reference_mine_rules(labelled_urls, least=5)
    assert (("path:casino", "path:free"), "block") in {
        rule[:2] for rule in actual_rules
    }

    for row in apply_mined_rules(pages_df, rules_df).collect():
        matching_rules = [
            rule for rule in actual_rules if tokenize_url(row.url).issuperset(rule[0])
        ]
        best_rule = max(matching_rules, key=lambda rule: rule[::-1], default=None)
        assert row.mined_rule == (best_rule and " ".join(best_rule[0]))


def test_highest_confidence_matching_rule_takes_precedence(spark):
    rules = [
        (["path:casino", "path:free"], "block", 0.1, 1.0),
        (["host:uni"], "allow", 0.3, 0.96),
        (["query:tie"], "allow", 0.2, 0.97),
        (["query:tie"], "block", 0.2, 0.97),
    ]
    expected = [
        ("http://uni.edu/Free-Casino", "path:casino path:free", 1.0, "block"),
        ("http://uni.edu/casino", "host:uni", 0.96, "allow"),
        ("http://uni.edu/casino", "host:uni", 0.96, "allow"),
        ("http://x.edu/?tie", "query:tie", 0.97, "block"),
        ("http://free.casino/", None, None, "review"),
        (None, None, None, "review"),
    ]
    pages_df = add_conflicting_columns(
        table(spark, [row[:1] for row in expected], "url string"), "profile"
    )
    result_df = apply_mined_rules(
        pages_df, table(spark, rules, RULES_SCHEMA), default="review"
    )
    assert_rows(result_df.drop("profile"), expected)
    assert "Python" not in get_physical_plan(result_df)


def test_empty_training_set_produces_no_rules(spark):
    pages_df = table(spark, [("http://a.com/", None), (None, "block")], LABELLED_SCHEMA)
    rules_df = mine_rules(pages_df.limit(0))
    assert_rows(
        apply_mined_rules(pages_df, rules_df).select("mined_verdict"), [("allow",)] * 2
    )
    assert apply_mined_rules(pages_df.limit(0), rules_df).isEmpty()

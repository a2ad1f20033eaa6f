"""Tests for URL rules and the fallback boosted-tree classifier. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsefold.llm.queries import URL_RULES
from pulsefold.llm.trees import BoostedTrees
from pulsefold.llm.url_filter import (
    Rule,
    UrlClassifier,
    apply_rules,
    classify_urls,
    lexical_features,
)
from tests.llm.corpora import (
    sort_rows,
    get_physical_plan,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

URL_RULE_CASES = [
    (
        "https://A.Example.COM/en/x?y#z",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "http://www.example.com/en/",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/a",
        "m.www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("x://net/fr/\nline", "net", "/fr/\nline", "net/fr/", "block"),
    ("http://example.com?next=/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("http://ÉCOLE.net/es#/", "École.net", "/es", None, None),
    ("://a.org/b://c.com/", "a.org", "/b://c.com/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)


def make_labelled_urls_df(spark, seed: int, count: int):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site, section, title = prose(rng, 3).split()
        base_url = f"https://{site}.example/{section}/{title}"
        spam_urls = [
            f"https://{site}.invalid/{section}/{title}",
            f"{base_url}?{'&'.join(f'{key}={rng.randrange(99)}' for key in 'abcd')}",
            f"https://{rng.getrandbits(64):x}.example/{section}",
            f"{base_url}.exe",
        ]
        benign_urls = [
            base_url,
            f"{base_url}.html",
            f"{base_url}?page={rng.randrange(9)}",
        ]
        is_blocked = rng.random() < 0.3
        rows.append((rng.choice(spam_urls if is_blocked else benign_urls), is_blocked))
    return spark.createDataFrame(rows, "url string, blocked boolean").coalesce(2)


@pytest.fixture(scope="module")
def classifier(spark):
    null_rows_df = spark.createDataFrame(
        [(None, True), ("http://a.example/", None)], "url string, b boolean"
    )
    return UrlClassifier.fit(
        make_labelled_urls_df(spark, 0, 1500).union(null_rows_df), max_rows=1000
    )


def test_longest_matching_rule_takes_precedence(spark):
    assert collect_sorted_tuples(
        apply_rules(make_pages_df(spark, (r[0] for r in URL_RULE_CASES)), URL_RULES)
    ) == sort_rows(URL_RULE_CASES)


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        Rule("maybe", "com")


def test_lexical_features(spark):
    url = "https://a-1.b.example/x/y2/?k=&l=é3#4"
    features = make_pages_df(spark, [url]).withColumns(lexical_features()).first()
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    assert (
        features.length,
        features.depth,
        features.parameters,
        features.empty_parameters,
    ) == (37, 2, 2, 1)
    assert (features.host_labels, features.host_hyphens) == (3, 1)
    assert (features.digit_ratio, features.entropy) == pytest.approx((4 / 37, entropy))


def test_classifies_held_out_urls_accurately(spark, classifier):
    classified_df = classify_urls(make_labelled_urls_df(spark, 1, 500), [], classifier)
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 490


def test_suffix_statistics_use_full_dataset_instead_of_sample(classifier):
    assert (
        classifier.suffixes.where("kind = 'top_level'").agg(F.sum("urls")).first()[0]
        == 1500
    )


def test_probability_column_matches_fitted_tree_predictions(spark):
    features = np.random.default_rng(0).random((200, 2))
    model = BoostedTrees.fit(
        features, (features.sum(axis=1) > 1) * 1.0, 6, depth=3, learning_rate=0.3
    )
    df = spark.createDataFrame(features.tolist(), "x double, y double")
    actual = [row[0] for row in df.select(model.probability([df.x, df.y])).collect()]
    log_odds = model.prior + 0.3 * sum(tree.predict(features) for tree in model.trees)
    assert np.allclose(actual, 1 / (1 + np.exp(-log_odds)))


def test_classifies_edge_case_rows_without_python_udfs(spark, classifier):
    urls = [row[0] for row in URL_RULE_CASES] * 2 + ["http://a.org/" + "é9/" * 100_000]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, urls), "host", "row", "length", "block_probability"
    )
    classified_df = classify_urls(pages_df, URL_RULES, classifier)
    rows = classified_df.collect()
    assert len(rows) == len(urls) and len(set(rows)) == len(set(urls))
    assert all(
        row.verdict in ("allow", "block") and row.length == "clash" for row in rows
    )
    assert {(r[0], r[4]) for r in URL_RULE_CASES if r[4]} <= {
        (row.url, row.verdict) for row in rows
    }
    assert not re.search(
        "EvalPython|InArrow|InPandas|SortMergeJoin", get_physical_plan(classified_df)
    )


def test_allows_all_urls_when_training_set_is_empty(spark):
    urls_df = make_labelled_urls_df(spark, 0, 10)
    classified_df = classify_urls(urls_df, [], UrlClassifier.fit(urls_df.limit(0)))
    assert set(collect_sorted_tuples(classified_df, "verdict")) == {("allow",)}

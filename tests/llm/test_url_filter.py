import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import lit

from failsift.llm import queries
from failsift.llm.url_filter import UrlRule, apply_rules, fit_url_model, classify_urls
from tests.llm.support import CONFLICTING_COLUMNS, bag, read_stored_rows

# All URLs here are synthetic test data.
RULE_CASES = [
    ("https://WWW.Example.ORG/es/1?x#y", "www.example.org", "/es/1", "example.org/es/"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/"),
    ("http://example.org", "example.org", "", None),
    ("http://example.org?to=/es/", "example.org", "", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("http://com/de/", "com", "/de/", "com/de/"),
    ("http://telecom/de/", "telecom", "/de/", None),
    ("x://É.com/fr/a://b\nc#d", "É.com", "/fr/a://b\nc", "com/fr/"),
    ("://a.net/" + "long/" * 40_000, "a.net", "/" + "long/" * 40_000, None),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]
VERDICT_BY_RULE = {str(rule): rule.verdict for rule in queries.URL_RULES}


def make_pages_df(spark, rows):
    extra_columns = {name: lit("own") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(rows, "page_id bigint, url string").withColumns(
        extra_columns
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [*enumerate(RULE_CASES), (0, RULE_CASES[0]), (None, RULE_CASES[1])]
    pages_df = make_pages_df(spark, [(page_id, url) for page_id, (url, *_) in cases])
    model = fit_url_model(apply_rules(pages_df, queries.URL_RULES))
    classified_rows = classify_urls(pages_df, model, queries.URL_RULES).collect()
    assert bag(row[:4] for row in classified_rows) == bag(
        (i, *expected) for i, (_, *expected) in cases
    )
    for row in classified_rows:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == VERDICT_BY_RULE.get(row.rule, model_verdict)


def test_held_out_accuracy_with_small_training_set(spark):
    rng = random.Random(0)
    keywords = {
        "block": ["casino", "pills", "jackpot"],
        "allow": ["library", "news", "science"],
    }

    def generate_url(verdict):
        parts = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(3)]
        parts[rng.randrange(3)] += rng.choice(keywords[verdict])
        return "https://{}.example/{}/{}".format(*parts)

    labelled_rows = [
        (generate_url(verdict), verdict) for verdict in ["allow", "block"] * 300
    ]
    training_rows = [
        *labelled_rows[:400],
        (None, "block"),
        ("http://a.example/", None),
        ("", "maybe"),
    ]
    model = fit_url_model(
        spark.createDataFrame(training_rows, "url string, verdict string")
    )
    holdout_df = make_pages_df(
        spark, [(i, labelled_rows[i][0]) for i in range(400, 600)]
    )
    classified_rows = classify_urls(holdout_df, model).collect()
    assert (
        np.mean(
            [row.verdict == labelled_rows[row.page_id][1] for row in classified_rows]
        )
        >= 0.98
    )


def test_model_fitted_without_labels_allows_all_urls(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.net/")])
    classified_df = classify_urls(pages_df, fit_url_model(apply_rules(pages_df, [])))
    assert bag(classified_df) == [(1, "a.net", "/", None, "allow", 0.5)]


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        UrlRule("deny", "org", "/")


def test_verdicts_for_stored_pages_match_rules(spark, sample_dir):
    def match_url(url):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        host_rules = (
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        )
        matching_rules = [
            str(rule) for rule in host_rules if path.startswith(rule.path)
        ]
        return host, path, max(matching_rules, key=len, default=None)

    classified_rows = queries.url_verdicts(spark, sample_dir).collect()
    rows = read_stored_rows(sample_dir, "pages", "page_id", "url")
    assert bag(row[:4] for row in classified_rows) == bag(
        (page_id, *match_url(url)) for page_id, url in rows
    )
    assert all(
        row.verdict == VERDICT_BY_RULE[row.rule] for row in classified_rows if row.rule
    )

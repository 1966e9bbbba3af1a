"""Tests for URL rule matching and model accuracy on unseen hosts. All URLs are synthetic."""

import random

import pytest

from flowsentry.llm.queries import URL_RULES
from flowsentry.llm.url_filter import Rule, fit_url_model, classify_urls
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

TOPICS = {
    True: ["casino", "jackpot", "pills"],
    False: ["library", "weather", "recipes", "school"],
}


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def fit_model(spark, rows, **options):
    labelled_df = spark.createDataFrame(rows, "url string, blocked boolean")
    return fit_url_model(with_conflicting_columns(labelled_df), **options)


def labelled_url(number):
    rng = random.Random(number)
    blocked = number % 5 == 0
    topic = rng.choice(TOPICS[blocked])
    name = generate_text(1, number).strip(".,")
    candidates = [
        f"{name}{topic}.example/{number}",
        f"{topic}-{name}.test/",
        f"{name}.test/{topic}/7",
    ]
    return f"https://{rng.choice(candidates)}", blocked


def test_url_parsing_and_rule_matching(spark):
    long_path = "/" + "x" * 600_000
    cases = {
        "http://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://net/#top": ("net", "/", "net/", "block"),
        "http://example.com/de/a\nb": (
            "example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "http://Ä.org/fr/": ("Ä.org", "/fr/", "org/fr/", "allow"),
        "http://a.test?to=http://b.net/": ("a.test", "", None, "allow"),
        f"http://a.net{long_path}": ("a.net", long_path, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (None, None), (None, None)]
    untrained_model = fit_model(spark, [(None, True), ("a", None)])
    classified_df = classify_urls(
        create_pages_df(spark, rows), URL_RULES, untrained_model
    )
    expected = sort_rows((page_id, *cases[url]) for page_id, url in rows)
    assert collect_sorted_tuples(classified_df, *classified_df.columns[:5]) == expected


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, list(map(labelled_url, range(600))), max_examples=400)


def test_classifies_held_out_urls_accurately(spark, model):
    held_out = dict(enumerate(map(labelled_url, range(1_000, 1_500))))
    classified_df = classify_urls(
        create_pages_df(spark, [(n, url) for n, (url, _) in held_out.items()]),
        [],
        model,
    )
    is_correct = [
        (row.verdict == "block") == held_out[row.page_id][1]
        for row in classified_df.collect()
    ]
    assert sum(is_correct) >= 0.99 * len(held_out)


def test_rules_override_model_and_ties_resolve_to_block(spark, model):
    rules = [
        Rule("allow", "test", "/"),
        Rule("block", "b.test", "/"),
        Rule("allow", "b.test", "/"),
    ]
    pages_df = create_pages_df(
        spark, [(1, "https://casino.test/"), (2, "https://library.b.test/")]
    )
    classified_df = classify_urls(pages_df, rules, model)
    assert collect_sorted_tuples(classified_df, "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
    ]
    assert classify_urls(create_pages_df(spark, []), rules, model).count() == 0

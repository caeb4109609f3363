"""Tests for URL rules and the n-gram model. All URLs are synthetic."""

import re

import pytest

from leadloom.llm.plans import URL_RULES, url_verdicts
from leadloom.llm.urls import UrlRule, fit_url_model, classify_urls, load_starter_urls
from tests.builders import make_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(load_starter_urls(spark))


def make_urls_df(spark, *urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    cases = [
        (
            "https://WWW.Example.com/en/A?x=/y#z",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://casino-poker.com/", "casino-poker.com", "/", "com/", "allow"),
        ("http://casino-poker.com?to=/", "casino-poker.com", "", None, "block"),
        ("x://net/fr/://b\n", "net", "/fr/://b\n", "net/fr/", "block"),
        ("http://É.library.org#/es/", "É.library.org", "", None, "allow"),
        (
            "http://wiki.org/" + "z" * 200_000,
            "wiki.org",
            "/" + "z" * 200_000,
            None,
            "allow",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = with_conflicting_columns(
        make_urls_df(spark, *(case[0] for case in cases)), "host", "rule", "chance"
    )
    classified_df = classify_urls(urls_df, model, URL_RULES).select(
        "url", "host", "path", "rule", "verdict", "chance"
    )
    assert classified_df.collect() == [(*case, "mine") for case in cases]
    assert not re.search("Exchange|Python|Arrow|UDF", get_physical_plan(classified_df))


def test_first_rule_takes_precedence_on_equal_length(spark, model):
    rules = [UrlRule("block", "a.org"), UrlRule("allow", "org", "/b/")]
    assert (
        classify_urls(make_urls_df(spark, "http://a.org/b/"), model, rules)
        .first()
        .verdict
        == "block"
    )


def test_accuracy_on_held_out_hosts(spark):
    labelled_df = load_starter_urls(spark)
    held_out_filter = "crc32(parse_url(url, 'HOST')) % 4 = 0"
    classified_df = classify_urls(
        labelled_df.where(held_out_filter),
        fit_url_model(labelled_df.where(f"NOT {held_out_filter}")),
    )
    assert (
        classified_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.75
    )


def test_blocks_on_path_alone_and_allows_benign_lookalike_hosts(spark, model):
    cases = {
        "https://plainhost.org/old/buy-cheap-viagra-pills": "block",
        "https://plainhost.org/old/opening-hours": "allow",
        "https://winchester.ac.uk/": "allow",
        "https://pharmacology.org/": "allow",
        "https://tracker.someproject.org/": "allow",
        "https://buy-cialis.net/": "block",
        "https://paypa1-login-verify.info/": "block",
    }
    assert [
        row.verdict
        for row in classify_urls(make_urls_df(spark, *cases), model).collect()
    ] == list(cases.values())


def test_uses_custom_labels_from_input_folder(spark, tmp_path):
    labels = [
        (f"http://{name}{i}.org/", name == "museum")
        for name in ("museum", "casino")
        for i in range(9)
    ]
    make_df(spark, "url string, blocked boolean", labels).write.parquet(
        f"{tmp_path}/url_labels.parquet"
    )
    pages = [(1, "http://museum.org/"), (2, "http://casino.org/")]
    make_df(spark, "page_id bigint, url string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_sorted_rows(
        url_verdicts(spark, str(tmp_path)), "page_id", "verdict"
    ) == [(1, "block"), (2, "allow")]


@pytest.mark.parametrize(
    "labelled",
    [[], [(None, True), ("x://a.org/", None), ("", True)], [("x://wiki.org", False)]],
)
def test_model_without_blocked_examples_allows_all_urls(spark, labelled):
    untrained_model = fit_url_model(
        make_df(spark, "url string, blocked boolean", labelled)
    )
    assert (
        classify_urls(make_urls_df(spark, "http://casino.org/"), untrained_model)
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(make_urls_df(spark), untrained_model).isEmpty()

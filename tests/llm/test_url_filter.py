"""Tests for URL rules and the fallback classifier for unmatched URLs. All URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sales_margin.llm.arrays import byte_ngrams
from sales_margin.llm.queries import URL_RULES, url_verdicts
from sales_margin.llm.statements import URL_RULE_MATCHES
from sales_margin.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    with_rules,
)
from tests.helpers import to_sorted_tuples
from tests.llm import corpora

WORDS = {ALLOW: "news wiki science docs library", BLOCK: "casino pills 777 bonus xx"}


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(2)


def generate_urls(verdict, tld, count):
    rng = random.Random(verdict + tld)
    words = WORDS[verdict].split()
    return [
        f"https://{'-'.join(rng.sample(words, 2))}.{tld}/{rng.choice(words)}/{number}"
        for number in rng.sample(range(10_000), count)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        None: ("", "", None, None),
        "example.org/es/": ("", "", None, None),
        "http://example.org": ("example.org", "", None, None),
        "http://example.org?a=/es/": ("example.org", "", None, None),
        "HTTP://WWW.Example.ORG/es/1#x": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org/en/10?x": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            BLOCK,
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "://org/": ("org", "/", "org/", ALLOW),
        "http://É.com/de/\nx://a.org/": ("É.com", "/de/\nx://a.org/", "com/de/", BLOCK),
        "http://a.com:80/fr/": ("a.com:80", "/fr/", None, None),
        "http://a.com/fr": ("a.com", "/fr", None, None),
    }
    rows = to_sorted_tuples(with_rules(make_urls_df(spark, expected), URL_RULES))
    assert {url: tuple(rest) for url, *rest in rows} == expected


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/ab")]
    assert (
        with_rules(make_urls_df(spark, ["x://a.test/ab"]), rules).first().verdict
        == BLOCK
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_urls = [
        (url, verdict)
        for verdict in WORDS
        for url in generate_urls(verdict, "test", 300)
    ]
    train_df = with_rules(spark.createDataFrame(labelled_urls, ["url", "known"]), [])
    return fit_url_model(train_df.withColumn("verdict", train_df.known), capacity=2000)


def test_next_byte_probabilities_sum_to_one_for_each_context(model):
    for ngram in byte_ngrams(pa.array(["wiki-news.test/ü?"]), 5)[0]:
        continuations = ngram >> 8 << 8 | np.arange(256)
        for class_model in (model.accepted, model.rejected):
            assert np.exp(
                class_model.log_chances(continuations)
            ).sum() == pytest.approx(1)


def test_model_classifies_unmatched_hosts_and_rules_override_model(spark, model):
    expected = {
        url: verdict
        for verdict in WORDS
        for url in generate_urls(verdict, "invalid", 50)
    }
    expected["http://casino-777.example/pills/"] = ALLOW
    edge_case_urls = [None, None, "", "x://" + "long/" * 100_000]
    pages_df = corpora.with_clashing_columns(
        make_urls_df(spark, [*expected, *edge_case_urls])
    )
    result = classify_urls(pages_df, [UrlRule(ALLOW, "example", "/")], model).toArrow()
    corpora.assert_clashing_columns_survive(result)
    assert result.num_rows == len(expected) + len(edge_case_urls)
    assert expected.items() < set(to_sorted_tuples(result, "url", "verdict"))
    assert all(
        0 <= probability <= 1 for probability in result["block_chance"].to_pylist()
    )


@pytest.mark.parametrize("urls", [[], ["x://a.test/", "x://b.test/", "x://a.example/"]])
def test_model_blocks_nothing_without_examples_of_both_classes(spark, urls):
    classified_df = classify_urls(
        make_urls_df(spark, urls), [UrlRule(BLOCK, "test", "/")]
    )
    assert dict(to_sorted_tuples(classified_df, "url", "verdict")) == dict(
        zip(urls, [BLOCK, BLOCK, ALLOW])
    )


def test_sample_page_rules_match_reference_sql_and_model_learns_them(spark, data_root):
    result = url_verdicts(spark, f"{data_root}/sf0.1").toArrow()
    expected = to_sorted_tuples(
        corpora.run_reference_sql(URL_RULE_MATCHES, f"{data_root}/sf0.1")
    )
    rows = to_sorted_tuples(
        result, "page_id", "host", "path", "rule", "verdict", "block_chance"
    )
    assert [(*row[:4], row[3] and row[4]) for row in rows] == expected
    is_correct = [
        (verdict == BLOCK) == (probability > 0.5)
        for *_, rule, verdict, probability in rows
        if rule
    ]
    assert np.mean(is_correct) >= 0.9

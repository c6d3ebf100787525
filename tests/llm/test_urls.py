"""Tests that matching URL rules take precedence and character n-gram models generalise to unmatched URLs."""

import re

import numpy as np

from gaugeworks.llm import queries
from gaugeworks.llm.queries import URL_RULES
from gaugeworks.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from gaugeworks.sources.dataset import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    load,
    get_physical_plan,
    make_text,
    with_conflicting_columns,
)


def pages(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


def expected_ruling(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def test_classifies_sample_pages_without_a_shuffle(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    rows = result.collect()
    urls = dict(load(sample_dir, "pages", "page_id", "url"))
    assert len(rows) == len(urls) and "Exchange" not in get_physical_plan(result)
    for row in rows:
        *parts, verdict = expected_ruling(urls[row.page_id])
        assert row[1:5] == (
            *parts,
            verdict or (BLOCK if row.block_probability > 0.5 else ALLOW),
        )
    assert {row.verdict for row in rows if row.rule is None} == {ALLOW, BLOCK}


def test_handles_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://a.com",
        "http://a.com?x=/",
        "http://COM/",
        "http://telecom/",
        "HTTP://WWW.Example.COM/en/1",
        "http://a.www.example.com/en/#x",
        "http://myexample.com/en/",
        "://É.net/fr/\n\0",
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "http://a.org/?u=http://b.net/es/",
        "http://b.net/es/",
        "http://b.net/es/",
        "http://b.net/" + "x" * 1_200_000,
    ]
    pages_df = with_conflicting_columns(pages(spark, urls)).selectExpr(
        "*", "1 AS host", "2 AS path", "3 AS verdict"
    )
    rule_verdicts_df = apply_rules(pages_df, URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(rule_verdicts_df, map(expected_ruling, urls))
    classified_rows = classify_urls(pages_df, URL_RULES).collect()
    assert len(classified_rows) == len(urls) and {
        row.verdict for row in classified_rows
    } == {ALLOW, BLOCK}
    assert {
        (row.verdict, row.block_probability) for row in classified_rows if not row.host
    } == {(ALLOW, None)}


def test_model_classifies_urls_that_match_no_rule(spark):
    def make_url(seed, tld):
        return f"http://{make_text(seed, 1)}.{tld}/{make_text(seed, 4, 'xyz0189ab' if seed % 2 else 'aeioulnrst')}"

    matched_urls = [
        make_url(seed, "biz" if seed % 2 else "edu") for seed in range(1200)
    ]
    unmatched_url_labels = {
        make_url(seed, "org"): seed % 2 for seed in range(2000, 2200)
    }
    classified_df = classify_urls(
        pages(spark, [*matched_urls, *unmatched_url_labels]),
        [Rule(BLOCK, "biz"), Rule(ALLOW, "edu")],
    )
    rows = classified_df.filter("rule IS NULL").collect()
    assert (
        np.mean(
            [(row.verdict == BLOCK) == unmatched_url_labels[row.url] for row in rows]
        )
        > 0.97
    )
    assert (
        np.mean(
            [
                (row.block_probability - unmatched_url_labels[row.url]) ** 2
                for row in rows
            ]
        )
        < 0.03
    )


def test_distributed_and_collected_models_give_same_verdicts(spark):
    def fit_and_classify(max_ngrams):
        model = fit_url_model(apply_rules(pages_df, rules), max_ngrams=max_ngrams)
        return collect_rows(classify_urls(pages_df, rules, model))

    rules = [Rule(BLOCK, "biz"), Rule(ALLOW, "edu")]
    tlds = ("biz", "edu", "org")
    urls = [
        f"http://{make_text(seed, 1)}.{tlds[seed % 3]}/{make_text(seed, 2, 'abcé😀')}"
        for seed in range(300)
    ]
    pages_df = pages(spark, [None, "", urls[2], *urls])
    assert_same_rows(fit_and_classify(0), fit_and_classify(1_000_000), tolerance=1e-8)


def test_allows_unmatched_urls_without_training_examples_of_both_verdicts(spark):
    pages_df = pages(spark, ["http://a.net/es/", "http://a.net/de/"])
    assert_same_rows(
        classify_urls(pages_df, URL_RULES).select("rule", "verdict"),
        [("net/es/", BLOCK), (None, ALLOW)],
    )
    assert collect_rows(apply_rules(pages_df, []).select("verdict")) == [
        (None,),
        (None,),
    ]
    assert classify_urls(pages(spark, []), URL_RULES).count() == 0

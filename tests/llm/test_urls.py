"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest

from loadwright.llm import queries
from loadwright.llm.filters.boosting import BoostingSettings, fit_trees
from loadwright.llm.filters.urls import (
    apply_rules,
    parse_host_and_path,
    classify_urls,
    train_url_model,
)
from loadwright.llm.queries import URL_RULES
from loadwright.sources.small import create_local_df
from tests.llm.corpora import words
from tests.support import get_executed_plan

LABELLED_URLS_SCHEMA = "url string, verdict string"


def labelled_url(number):
    """Generate a (url, verdict) pair. Blocked URLs have a random hex host, many query parameters or a bad suffix."""
    rng, (host, *path) = random.Random(number), words(number, 2 + number % 3)
    suffix = rng.choice(["example", "test"])
    query = rng.choice(["", "?page=2"])
    if (kind := rng.randrange(7)) == 0:
        host = f"{rng.getrandbits(80):x}"
    elif kind == 1:
        query = "?" + "&".join(
            f"{name}=x" for name in words(-number, rng.randint(3, 6))
        )
    elif kind == 2:
        suffix = "invalid"
    return f"https://{host}.{suffix}/{'/'.join(path)}{query}", (
        "block" if kind < 3 else "allow"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_url, range(1500)), (None, "block"), ("https://a.test/", None)]
    return train_url_model(
        create_local_df(spark, rows, LABELLED_URLS_SCHEMA),
        max_examples=1000,
        settings=BoostingSettings(trees=4),
    )


def test_classifies_unseen_urls_accurately_without_python_udfs_or_shuffle(spark, model):
    pages_df = create_local_df(
        spark, map(labelled_url, range(2000, 2500)), "url string, truth string"
    )
    classified_df = classify_urls(pages_df, {}, model)
    assert classified_df.where("verdict = truth").count() >= 0.98 * 500
    assert not any(
        node in get_executed_plan(classified_df)
        for node in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, None),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "a?b://com/de/\nc://d": ("com", "/de/\nc://d", "com/de/", "block"),
        "https://É.telecom/fr/": ("É.telecom", "/fr/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        create_local_df(spark, [[url] for url in expected], "url string"), URL_RULES
    )
    assert {row.url: row[1:] for row in result_df.collect()} == expected


def test_extracts_lexical_features(spark, model):
    url = "https://a-b.c.test/x1/22/?p=1&q=é#r&s"
    row = model.suffixes.features(
        create_local_df(spark, [[url]], "url string").withColumns(parse_host_and_path())
    ).first()
    assert (
        row.url_length,
        row.host_depth,
        row.path_depth,
        row.host_hyphens,
        row.parameters,
    ) == (len(url), 2, 2, 1, 2)
    assert row.digit_ratio == pytest.approx(4 / len(url))
    assert row.entropy == pytest.approx(
        -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
    )
    assert row.tld_urls > 0 == row.domain_urls


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    urls = [
        None,
        "",
        "://",
        *["http://example.com/de/"] * 2,
        "http://example.com/fr/",
        f"a://{'é1' * 50_000}",
    ]
    schema = "url string, verdict int, bucket int, entropy int, page int"
    pages_df = create_local_df(spark, [(url, 1, 2, 3, 4) for url in urls], schema)
    classified_rows = classify_urls(pages_df, URL_RULES, model).collect()
    assert [row.url for row in classified_rows] == urls
    assert all(
        row.verdict in ("allow", "block")
        and (row.bucket, row.entropy, row.page) == (2, 3, 4)
        for row in classified_rows
    )
    assert [row.verdict for row in classified_rows[3:6]] == ["block", "block", "allow"]
    assert classify_urls(pages_df.limit(0), URL_RULES, model).isEmpty()


def test_model_trained_without_examples_blocks_nothing(spark):
    untrained_model = train_url_model(create_local_df(spark, [], LABELLED_URLS_SCHEMA))
    assert (
        classify_urls(
            create_local_df(spark, [labelled_url(1)], LABELLED_URLS_SCHEMA),
            {},
            untrained_model,
        )
        .first()
        .verdict
        == "allow"
    )


def test_more_boosting_rounds_reduce_training_error(spark):
    training_df = spark.range(400).selectExpr(
        "id % 20 AS x", "id div 20 AS y", "int(id % 20 + id div 20 > 19) AS label"
    )

    def count_errors(num_trees):
        model = fit_trees(
            training_df,
            ["x", "y"],
            BoostingSettings(trees=num_trees, depth=1, rate=1.0),
        )
        scored_df = training_df.withColumn("vector", model.feature_vector()).withColumn(
            "score", model.probability("vector")
        )
        return scored_df.where("int(score > 0.5) <> label").count()

    assert count_errors(10) < count_errors(1) / 2


def test_url_verdicts_query_on_sample(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    assert all(
        row.verdict
        == URL_RULES.get(row.rule, "block" if row.block_score > 0.5 else "allow")
        for row in rows
    )

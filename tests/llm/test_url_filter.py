"""Test URL rules on explicit cases and propagation against a dense power iteration. Hosts are fictitious."""

import random
import re

import numpy as np

from offblock.llm.queries import URL_RULES, url_verdicts
from offblock.llm.url_filter import Rule, compute_host_scores, classify_urls
from tests.llm.support import get_physical_plan, with_clashing_columns
from tests.support import assert_rows

SEED_SCHEMA = "host string, trust double, distrust double"


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return with_clashing_columns(df)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://alone.net?/en/", "alone.net", "", None, "allow"),
        ("x://org/fr/\n://a.net/", "org", "/fr/\n://a.net/", "org/fr/", "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("http://ÄB.planet/", "Äb.planet", "/", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    html_bodies = [None, "", "<a " * 100_000]
    rows = [(None, url, html) for url, *_ in cases for html in html_bodies]
    result = classify_urls(pages(spark, rows), URL_RULES, steps=1)
    assert_rows(
        result.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases] * 3,
    )


def test_distrust_propagates_to_hosts_linking_to_blocked_host(spark):
    html_by_host = {
        "spam.test": "<a href='https://victim.test/'>",
        "feeder.test": '<A class="x" HREF="//SPAM.test/a"><a href="http://feeder.test/">',
        "second.test": "<a href=http://feeder.test>",
        "victim.test": '<a href="/local">',
        "vouched.test": '<a href="http://listed.test">',
        "library.test": '<a href="http://vouched.test">',
    }
    rows = [
        (page_id, f"http://{host}/", html)
        for page_id, (host, html) in enumerate(html_by_host.items())
    ]
    rules = [Rule("block", "spam.test"), Rule("allow", "library.test")]
    seeds_df = spark.createDataFrame([("listed.test", 0.0, 1.0)], SEED_SCHEMA)
    result = classify_urls(pages(spark, rows), rules, seeds_df, steps=3)
    assert_rows(
        result.select("host", "verdict", "trust", "distrust"),
        [
            ("spam.test", "block", 0.0, 1.0),
            ("feeder.test", "block", 0.0, 0.85),
            ("second.test", "block", 0.0, 0.85**2),
            ("victim.test", "allow", 0.0, 0.0),
            ("vouched.test", "allow", 0.85, 0.85),
            ("library.test", "allow", 1.0, 0.85**2),
        ],
    )


def test_host_scores_match_dense_power_iteration(spark):
    rng, num_hosts = random.Random(8), 30
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(70)}
    adjacency = np.zeros((num_hosts, num_hosts))
    seeds = np.zeros((2, num_hosts))
    adjacency[tuple(zip(*edges, strict=True))] = seeds[0, :3] = seeds[1, 2:5] = 1
    scores = seeds.copy()
    for direction, matrix in enumerate([adjacency, adjacency.T]):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        for _ in range(7):
            scores[direction] = seeds[direction] + 0.85 * scores[direction] @ transition

    def to_host_rows(values):
        return [
            (str(host), *pair)
            for host, pair in enumerate(values.T.tolist())
            if any(pair)
        ]

    edge_rows = [(str(source), str(target)) for source, target in edges]
    result = compute_host_scores(
        spark.createDataFrame(edge_rows, "source string, target string"),
        spark.createDataFrame(to_host_rows(seeds), SEED_SCHEMA),
        steps=7,
    )
    assert_rows(result, to_host_rows(scores))


def test_physical_plan_has_no_python_udfs(spark, small_tables):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(url_verdicts(spark, small_tables))
    )

"""Tests for URL rules and trust propagation over the link graph. All hosts and pages are synthetic."""

import random

import numpy as np

from supplylake.frames import create_local_dataframe
from supplylake.llm.jobs import URL_RULES
from supplylake.llm.url_filter import UrlRule, compute_host_trust, classify_urls
from tests.compare import assert_rows_equal

PAGES_SCHEMA = "url STRING, html STRING"


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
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
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://a.com?x=/en/", "a.com", "", None, "allow"),
        ("http://É.net/es/x://b.com/", "É.net", "/es/x://b.com/", "net/es/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_local_dataframe(
        spark, [(row[0], None) for row in expected], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        pages_df.selectExpr("*", "1 AS HOST", "2 AS original"), URL_RULES
    )
    assert classified_df.columns == [
        "url",
        "html",
        "host",
        "original",
        "path",
        "rule",
        "verdict",
        "trust",
        "distrust",
    ]
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    links = {
        "good.test": ["vouched.test"],
        "bad.test": ["victim.test"],
        "feeder.test": ["BAD.test"],
        "far.test": ["feeder.test"],
        "vouched.test": ["bad.test"],
        "victim.test": [],
    }
    pages = [
        (
            f"http://{host}/",
            "<p>filler</p>" * 9000
            + "".join(f"<A class=x HREF='https://{target}/p'>" for target in targets),
        )
        for host, targets in links.items()
    ]
    rules = [
        UrlRule("allow", "good.test"),
        UrlRule("allow", "bad.test"),
        UrlRule("block", "bad.test"),
    ]
    blocked_df = classify_urls(
        create_local_dataframe(spark, pages, PAGES_SCHEMA), rules
    ).filter("verdict = 'block'")
    assert_rows_equal(
        blocked_df.select("host"), [("bad.test",), ("feeder.test",), ("far.test",)]
    )


def test_host_trust_matches_exact_pagerank_solution(spark):
    rng, num_hosts = random.Random(3), 30
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(70)} | {
        (host, 1) for host in range(2, num_hosts, 2)
    }
    links_df = create_local_dataframe(
        spark,
        [(str(src), str(dst)) for src, dst in edges],
        "source STRING, target STRING",
    )
    seeds_df = create_local_dataframe(
        spark,
        [("0", True), ("1", False), ("1", False), (None, True)],
        "host STRING, trusted BOOLEAN",
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in compute_host_trust(
        links_df, seeds_df, damping=0.4, tolerance=0.002
    ).collect():
        actual[int(host)] = scores

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for seed, link_matrix in enumerate([adjacency, adjacency.T]):
        transition_matrix = (
            link_matrix / np.maximum(link_matrix.sum(axis=1, keepdims=True), 1)
        ).T
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.4 * transition_matrix, np.eye(num_hosts)[seed]
        )
        assert np.allclose(actual[:, seed], expected, atol=0.002)


def test_small_distrust_scores_across_a_link_farm_accumulate_at_its_owner(spark):
    edges = [
        edge
        for i in range(500)
        for edge in (("owner", f"farm{i}"), (f"farm{i}", "bad"))
    ]
    links_df = create_local_dataframe(spark, edges, "source STRING, target STRING")
    trust_df = compute_host_trust(
        links_df,
        create_local_dataframe(spark, [("bad", False)], "host STRING, trusted BOOLEAN"),
    )
    assert_rows_equal(
        trust_df.filter("host IN ('farm0', 'owner')"),
        [("farm0", 0.0, 0.85 / 500), ("owner", 0.0, 0.85**2)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(create_local_dataframe(spark, [], PAGES_SCHEMA), []).collect()
        == []
    )

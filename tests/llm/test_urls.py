"""Tests for URL rules, PageRank against a dense solver, and verdicts on synthetic link graphs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from leadline.llm import link_trust, queries, queries_sql
from leadline.llm.link_trust import compute_host_scores
from leadline.llm.urls import extract_host_links, classify_urls, seeds_from_rules
from tests.llm.corpora import create_df, add_conflicting_columns
from tests.logs import assert_matches_sql, rows


def pages(spark, pairs):
    return create_df(spark, pairs, url=pa.string(), html=pa.string())


def create_seeds_df(spark, pairs):
    return create_df(spark, pairs, host=pa.string(), trusted=pa.bool_())


def solve_trust_scores(adjacency, damping, trusted, blocked):
    """Compute reference trust and distrust scores for every host with a dense linear solver."""
    num_hosts = len(adjacency)
    transitions = adjacency / adjacency.sum(axis=1, keepdims=True).clip(1)
    return [
        np.linalg.solve(
            np.eye(num_hosts) - damping * matrix, np.isin(range(num_hosts), seeds)
        )
        for matrix, seeds in [(transitions.T, trusted), (transitions, blocked)]
    ]


def create_linked_pages_df(spark, graph):
    anchor = '<a href="https://{}.test/">'.format
    return pages(
        spark,
        [
            (f"http://{host}.test/", "".join(map(anchor, targets)))
            for host, targets in graph.items()
        ],
    )


def test_scores_solve_the_pagerank_equations(spark, at_scale):
    rng = random.Random(0)
    num_hosts = 300
    damping = 0.3
    links = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(2000)
    ]
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)

    links_df = create_df(
        spark, [map(str, link) for link in links], host=pa.string(), target=pa.string()
    )
    seeds_df = create_seeds_df(
        spark, [("1", True), ("2", True), ("2", True), ("0", False), (None, True)]
    )
    actual = np.zeros((num_hosts, 2))
    for host, *scores in compute_host_scores(
        links_df, seeds_df, damping, tolerance=0.003
    ).collect():
        actual[int(host)] = scores
    expected = np.column_stack(
        solve_trust_scores(adjacency, damping, trusted=[1, 2], blocked=[0])
    )
    assert actual == pytest.approx(expected, abs=0.002)


def test_cycles_converge_in_few_jobs(spark, monkeypatch):
    staged_dfs = []
    original_staged = link_trust.staged
    monkeypatch.setattr(
        link_trust, "staged", lambda df: staged_dfs.append(df) or original_staged(df)
    )
    links = [(0, 1), (1, 0), (1, 2), (2, 3), (3, 1), (4, 3)]
    adjacency = np.zeros((5, 5))
    adjacency[tuple(zip(*links))] = 1
    links_df = create_df(
        spark, [map(str, link) for link in links], host=pa.string(), target=pa.string()
    )
    scores_df = compute_host_scores(
        links_df, create_seeds_df(spark, [("0", True), ("3", False)])
    )
    actual = np.array([row[1:] for row in rows(scores_df)])
    assert actual == pytest.approx(
        np.column_stack(solve_trust_scores(adjacency, 0.85, [0], [3])), abs=1e-3
    )
    assert len(staged_dfs) <= 12


def test_stops_early_when_cycle_cannot_affect_verdicts(spark, monkeypatch):
    calls, original_advance = [], link_trust._advance
    monkeypatch.setattr(
        link_trust, "_advance", lambda *args: calls.append(1) or original_advance(*args)
    )
    pages_df = create_linked_pages_df(
        spark, {"good": ["friend"], "friend": ["good"], "feeder": ["bad"]}
    )
    verdicts_df = classify_urls(
        pages_df, [], create_seeds_df(spark, [("good.test", True), ("bad.test", False)])
    )
    assert rows(verdicts_df.filter("verdict = 'block'"), "host") == [("feeder.test",)]
    assert len(calls) <= 4


def test_host_is_allowed_when_trust_reaches_it_after_distrust_converges(spark):
    pages_df = create_linked_pages_df(
        spark, {n: [n + 1] for n in range(4)} | {4: ["bad", "a", "b", "c"]}
    )
    verdicts_df = classify_urls(
        pages_df, [], create_seeds_df(spark, [("0.test", True), ("bad.test", False)])
    )
    assert rows(
        verdicts_df.filter("host = '4.test'"), "verdict", "trust", "distrust"
    ) == [("allow", pytest.approx(0.85**4), pytest.approx(0.85 / 4))]


def test_classifies_hosts_by_outbound_links(spark):
    graph = {
        "good": ["cited", "reporter"],
        "cited": [],
        "reporter": ["bad", "cited", "loner"],
        "bad": ["victim"],
        "victim": [],
        "feeder": ["bad"],
        "farm": ["feeder"],
        "booster": ["bad"],
        "loner": [],
    }
    pages_df = create_linked_pages_df(spark, graph)
    verdicts_df = classify_urls(
        pages_df, [], create_seeds_df(spark, [("good.test", True), ("bad.test", False)])
    )
    blocked = rows(verdicts_df.filter("verdict = 'block'"), "host")
    assert blocked == [
        (f"{name}.test",) for name in ("bad", "booster", "farm", "feeder")
    ]


def test_verdicts_match_dense_solver_and_block_high_trust_seed_and_link_farm(spark):
    rng, num_hosts = random.Random(1), 1060
    graph = {0: [], 1: [0], 2: [0]} | {n: [0] for n in range(60, num_hosts)}
    graph |= {n: rng.sample(range(n // 15 * 15), n // 15) for n in range(3, 60)}
    adjacency = np.array(
        [np.isin(range(num_hosts), graph[n]) for n in range(num_hosts)], float
    )
    trusted, blocked = [1, 2, 59], [0, 3]
    trust, distrust = solve_trust_scores(adjacency, 0.85, trusted, blocked)
    expected = {*blocked, *np.flatnonzero(distrust >= np.maximum(trust, 0.05))}
    assert trust[0] > distrust[0] and expected > {*range(60, num_hosts)}

    seeds_df = create_seeds_df(
        spark, [(f"{n}.test", n in trusted) for n in trusted + blocked]
    )
    blocked_df = classify_urls(
        create_linked_pages_df(spark, graph), [], seeds_df
    ).filter("verdict = 'block'")
    assert {
        int(host.removesuffix(".test")) for (host,) in rows(blocked_df, "host")
    } == expected


def test_splits_skewed_host_whose_pages_share_one_path(spark, at_scale, capsys):
    pages_df = pages(spark, [(f"http://big.test/?id={n}", None) for n in range(5000)])
    classify_urls(pages_df, [], create_seeds_df(spark, [])).explain()
    assert "_slice" in capsys.readouterr().out


def test_many_unlinked_seeds_do_not_affect_other_hosts(spark):
    links = [("farm", "feeder"), ("feeder", "bad")]
    pages_df = pages(
        spark,
        [
            (f"http://{host}.test/", f'<a href="//{target}.test">')
            for host, target in links
        ],
    )
    unlinked_seeds = [(f"unlinked{n}.test", n % 2 == 0) for n in range(4000)]
    for extra_seeds in ([], unlinked_seeds):
        verdicts_df = classify_urls(
            pages_df, [], create_seeds_df(spark, [("bad.test", False), *extra_seeds])
        )
        assert rows(verdicts_df, "host", "verdict", "distrust") == [
            ("farm.test", "block", pytest.approx(0.85**2)),
            ("feeder.test", "block", pytest.approx(0.85)),
        ]


def test_small_contributions_propagate_through_fan_out_and_fan_in(spark):
    links = [
        link
        for n in range(10_000)
        for link in (("seed", f"via{n}"), (f"via{n}", "hub"))
    ]
    links_df = create_df(spark, links, host=pa.string(), target=pa.string())
    scores_df = compute_host_scores(links_df, create_seeds_df(spark, [("seed", True)]))
    assert scores_df.filter("host = 'hub'").first().trust == pytest.approx(0.85**2)


def test_extracts_only_anchor_links_with_a_host(spark):
    html = """<A class=x HREF = 'HTTP://One.test?q'> <a href=//two.test> <a href="/own">
        <a data-href="//no.test"> <img src="http://no.test"> <a href="mailto:me@no.test">"""
    pages_df = pages(
        spark, [("http://a.test", html), (None, html), ("http://b.test", None)]
    )
    assert rows(extract_host_links(pages_df)) == [
        ("a.test", "one.test"),
        ("a.test", "two.test"),
    ]


def test_rule_matching_handles_edge_case_rows(spark):
    expected = {
        "HTTP://M.Example.NET/en/A?/de/#y": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://org/fr/http://net/": ("org", "/fr/http://net/", "org/fr/", "allow"),
        "://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://net/" + "x" * 100_000: ("net", "/" + "x" * 100_000, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages(
        spark, [(url, html) for url in expected for html in (None, "<a " * 50_000)]
    )
    verdicts_df = classify_urls(
        add_conflicting_columns(pages_df, "host"),
        queries.URL_RULES,
        create_seeds_df(spark, []),
    )
    actual = rows(verdicts_df, "url", "host", "path", "rule", "verdict")
    assert {row[0]: row[1:] for row in actual} == expected and len(actual) == 2 * len(
        expected
    )


def test_derives_seeds_from_majority_verdict_per_host(spark):
    urls = [
        "a.org/fr/",
        "a.org/fr/",
        "a.org/",
        "b.org/fr/",
        "b.org/",
        "c.net/",
        "d.org/",
    ]
    pages_df = pages(spark, [(f"http://{url}", None) for url in urls])
    expected = [("a.org", True), ("c.net", False)]
    assert rows(seeds_from_rules(pages_df, queries.URL_RULES)) == expected


def test_sample_pages_match_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert (
        assert_matches_sql(verdicts_df, queries_sql.URL_RULE_MATCHES_SQL, sample_dir)
        > 0
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            pages(spark, []), [], create_seeds_df(spark, [("a.test", False)])
        ).collect()
        == []
    )

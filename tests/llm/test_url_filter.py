"""Test reputation scores against a matrix PageRank and verdicts against hand-computed values. All data is synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame

from saldoverk.llm.queries import URL_RULES, url_verdicts
from saldoverk.llm.url_filter import UrlRule, host_links, host_reputation, classify_urls
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    load_shared_table,
)
from tests.support.comparing import data_folder, rows_of

LINKS = "source string, target string"
PAGES = "page_id long, url string, html string"


def create_hosts_df(spark, *hosts: str | None) -> DataFrame:
    return spark.createDataFrame([(host,) for host in hosts], "host string")


def reference_pagerank(
    adjacency: np.ndarray, seeds: list[int], iterations: int
) -> np.ndarray:
    seed_scores = np.isin(np.arange(len(adjacency)), seeds).astype(float)
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    scores = seed_scores
    for _ in range(iterations):
        scores = seed_scores + 0.85 * scores @ transition_matrix
    return scores


def test_trust_propagates_forward_and_distrust_backward(spark, as_if_large):
    rng, adjacency = Random(3), np.zeros((30, 30))
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(60)] + [
        (node, 7) for node in range(10, 25)
    ]
    for source, target in edges:
        adjacency[source, target] = source != target
    links_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges * 2] + [(None, "7"), ("0", None)], LINKS
    )
    reputation_df = host_reputation(
        links_df,
        create_hosts_df(spark, "0", "1", "1", None),
        create_hosts_df(spark, "7", "8"),
        iterations=5,
    )

    trust = reference_pagerank(adjacency, [0, 1], 5)
    distrust = reference_pagerank(adjacency.T, [7, 8], 5)
    rows = rows_of(reputation_df, "int(host)", "trust", "distrust", "is_blocked")
    assert [row[0] for row in rows] == list(np.flatnonzero(trust + distrust))
    for host, *scores, is_blocked in rows:
        assert scores == pytest.approx([trust[host], distrust[host]], abs=1e-8)
        assert is_blocked == (host in (7, 8) or distrust[host] - trust[host] > 0.1)


def test_links_come_from_anchors_and_parent_domains(spark):
    html = """<a href="/own">, <A class=x HREF='HTTPS://B.test/p'>, <a href=//c.test?q>, <img src="http://d.test/">,
              <a href="http://www.a.test/self">, <a href="mailto:x@e.test">, <a href="http://b.test#again">"""
    pages = [
        (1, "http://WWW.a.test/", html),
        (2, "http://b.test/", None),
        (3, None, html),
    ]
    assert rows_of(
        host_links(with_conflicting_columns(spark.createDataFrame(pages, PAGES)))
    ) == [("www.a.test", target) for target in ("a.test", "b.test", "c.test")]


def test_uses_longest_matching_rule_and_falls_back_to_reputation(spark):
    cases = {
        "https://Example.ORG/es/x?a#b": (
            "example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://a.b.example.org/en/12": (
            "a.b.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://bad.com/fr/": ("bad.com", "/fr/", "com/fr/", "allow"),
        "http://bad.com/en/http://org/": ("bad.com", "/en/http://org/", None, "block"),
        "http://tie.net/": ("tie.net", "/", "tie.net/", "block"),
        "://É.com:80/de/"
        + "x" * 100_000: ("É.com:80", "/de/" + "x" * 100_000, None, "allow"),
        "bad.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [*URL_RULES, UrlRule("allow", "tie.net"), UrlRule("block", "tie.net")]
    reputation_df = host_reputation(
        spark.createDataFrame([], LINKS),
        create_hosts_df(spark),
        create_hosts_df(spark, "bad.com"),
    )
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(page_id, url, None) for page_id, url in enumerate(cases)] * 2, PAGES
        )
    )
    classified_df = classify_urls(pages_df, rules, reputation_df)
    assert rows_of(classified_df, "page_id", "host", "path", "rule", "verdict") == [
        (page_id, *expected)
        for page_id, expected in enumerate(cases.values())
        for _ in range(2)
    ]
    assert_conflicting_columns_preserved(
        classified_df, "host", "path", "rule", "verdict", "trust"
    )
    assert classify_urls(pages_df.limit(0), [], reputation_df).isEmpty()


def test_blocks_link_farm_but_allows_trusted_site_with_one_bad_link(spark, tmp_path):
    links = {
        "portal.example.org": ["news.test"],
        "news.test": ["big-casino.test"],
        "farm.test": ["big-casino.test"],
        "feeder.test": ["farm.test"],
        "big-casino.test": ["innocent.test"],
        "innocent.test": [],
    }
    pages = [
        (0, f"http://{host}/", "".join(f'<a href="//{target}">' for target in targets))
        for host, targets in links.items()
    ]
    spark.createDataFrame(pages, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    blocked_df = url_verdicts(spark, str(tmp_path)).where("verdict = 'block'")
    assert rows_of(blocked_df, "host") == [
        ("big-casino.test",),
        ("farm.test",),
        ("feeder.test",),
    ]


def test_query_classifies_every_page_without_python_udfs(spark, capsys):
    result_df = url_verdicts(spark, data_folder("sf0.001"))
    assert rows_of(result_df, "page_id") == sorted(
        (page["page_id"],) for page in load_shared_table("sf0.001", "pages")
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)

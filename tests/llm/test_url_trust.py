"""Host rules and trust spread over links, against a direct computation."""

import numpy as np
import pytest

from fleetscope.llm import url_trust

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


def test_rules_hosts_and_paths(spark):
    rows = [("http://WWW.Example.com/en/a?x=/b#c", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
            ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
            ("https://m.example.com/de/", "m.example.com", "/de/", "com/", "allow"),
            ("https://m.example.com", "m.example.com", "", None, None),
            ("http://a.net/es/#top", "a.net", "/es/", "net/es/", "block"),
            ("http://notnet/es/", "notnet", "/es/", None, "allow"),
            ("http://x.com?u=http://y.net/es/", "x.com", "", None, None),
            ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow")]
    pages = spark.createDataFrame([(i, r[0], None, "a", 1) for i, r in enumerate(rows)],
                                  "page_id long, url string, html string, host string, rules int")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    got = {r.page_id: r for r in url_trust.judge(pages, rules).collect()}
    assert len(got) == len(rows)
    for i, (_, host, path, rule, verdict) in enumerate(rows):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict or verdict is None
    assert url_trust.judge(pages.limit(0), rules).count() == 0


def test_links_to_blocked_hosts_bring_distrust(spark):
    def link(*hosts):
        return "".join(f'<a href="http://{h}/x">' for h in hosts) + '<a href="/own"><A HREF=\'//good.com/y\'>' * (len(hosts) > 2)

    pages = [(1, "http://bad.net/es/1", link("farm.org")), (2, "http://farm.org/1", link("bad.net", "bad.net")),
             (3, "http://good.com/1", link("fine.org")), (4, "http://fine.org/1", link("good.com")),
             (5, "http://alone.org/1", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_trust.judge(df, spark.createDataFrame(RULES, "rule string, verdict string")).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_spread_equals_solved_equations(spark):
    rnd = np.random.default_rng(3)
    n = rnd.integers(0, 4, (6, 6)) * (1 - np.eye(6, dtype=int))
    n[2] = 0                                                          # a host without links
    edges = spark.createDataFrame([(f"h{i}", f"h{j}", int(n[i, j])) for i in range(6) for j in range(6) if n[i, j]],
                                  "source string, target string, n long")
    seeds = spark.createDataFrame([("h0", 1.0, 0.0), ("h1", 0.5, 0.5), ("h9", 0.0, 1.0)], "host string, trusted double, blocked double")
    got = {r.host: (r.trust, r.distrust) for r in url_trust.spread_trust(edges, seeds).collect()}
    for k, m, seed in ((0, n, [2 / 3, 1 / 3, 0, 0, 0, 0]), (1, n.T, [0, 1 / 3, 0, 0, 0, 0])):
        share = m / np.maximum(m.sum(axis=1, keepdims=True), 1)
        rank = np.linalg.solve(np.eye(6) - 0.85 * share.T, 0.15 * np.array(seed))
        assert [got.get(f"h{i}", (0, 0))[k] for i in range(6)] == pytest.approx(rank.tolist(), abs=1e-6)


def test_distrust_reaches_hosts_many_links_away(spark):
    edges = spark.createDataFrame([(f"h{i + 1}", f"h{i}", 1) for i in range(20)], "source string, target string, n long")
    seeds = spark.createDataFrame([("h0", 0.0, 1.0)], "host string, trusted double, blocked double")
    got = {r.host: r.distrust for r in url_trust.spread_trust(edges, seeds).collect()}
    assert got == pytest.approx({f"h{i}": 0.15 * 0.85 ** i for i in range(21)})

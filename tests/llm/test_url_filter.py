import re

import numpy as np
import pytest

from devpulse.llm import url_filter
from devpulse.llm.url_filter import Rule

# Rules, addresses and pages here are made up for the test.
RULES = [Rule("allow", "good.test", "/"), Rule("block", "good.test", "/ads/"), Rule("block", "bad.test", "/"), Rule("allow", "test", "/ads/open")]


def judged(spark, rows, **options):
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, host string, part int")
    return sorted(((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in
                   url_filter.judge_pages(pages, RULES, **options).collect()), key=str)


def linking(*hosts):
    return "".join(f'<p><A class="x" HREF = "https://{h}/start">to {h}</A> <a href=/local>local</a></p>' for h in hosts)


def plain_rule(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_longest_rule_decides_and_odd_addresses_are_allowed(spark):
    urls = [None, "", "no scheme", "http://", "http://GOOD.test", "http://good.test/", "http://notgood.test/", "ftp://a.Good.test/ads/x?y://z/#q",
            "http://good.test/ads/open", "http://bad.test?x=/", "http://bad.test/a#b?c", "http://bad.test/a#b?c", "x://y://bad.test/", "http://good.test/ads"]
    got = judged(spark, [(k, u, None) for k, u in enumerate(urls)] + [(None, None, "<a href='//x.test'>")])
    want = [(k, *plain_rule(u)) for k, u in enumerate(urls)] + [(None, "", "", None, None)]
    assert got == sorted([(*w[:4], w[4] or ("block" if w[1] == "bad.test" else "allow")) for w in want], key=str)


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    rows = [(1, "http://farm.test/a", linking("bad.test")), (2, "http://feeder.test/a", linking("farm.test")), (3, "http://bad.test/x", linking("shop.test")),
            (4, "http://good.test/x", linking("shop.test", "mixed.test")), (5, "http://mixed.test/y", linking("bad.test", "good.test")), (6, "http://shop.test/z", None)]
    verdicts = {host: verdict for _, host, _, _, verdict in judged(spark, rows)}
    assert verdicts == {"farm.test": "block", "feeder.test": "block", "bad.test": "block", "good.test": "allow", "mixed.test": "allow", "shop.test": "allow"}


@pytest.mark.parametrize("together", [100_000, 2])
def test_flow_equals_matrix_powers(spark, monkeypatch, together):
    monkeypatch.setattr(url_filter, "LINKS_TOGETHER", together)
    rng = np.random.default_rng(3)
    n = 12
    links = np.triu(rng.integers(0, 4, (n, n)), 1) + np.tril(rng.integers(0, 2, (n, n)), -1)
    trust, distrust = rng.random(n) * (rng.random(n) < 0.4), rng.random(n) * (rng.random(n) < 0.4)
    table = spark.createDataFrame([(f"h{a}", f"h{b}", int(links[a, b])) for a, b in zip(*np.nonzero(links))], "src string, dst string, links long")
    seeds = spark.createDataFrame([(f"h{k}", float(trust[k]), float(distrust[k])) for k in range(n)], "host string, trust double, distrust double")
    got = {r["host"]: (r["trust"], r["distrust"]) for r in url_filter.propagate(seeds, table, damping=0.5, tolerance=1e-4).collect()}

    shares = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    reach = np.linalg.inv(np.eye(n) - 0.5 * shares)
    want = np.stack([trust @ reach, reach @ distrust], axis=1)
    assert np.allclose([got.get(f"h{k}", (0, 0)) for k in range(n)], want, atol=0.01)


def test_empty_table_gives_no_rows(spark):
    assert judged(spark, []) == []

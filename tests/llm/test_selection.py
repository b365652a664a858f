"""Search, quality rules, URL filters, mixing and the whole pipeline on small made-up rows."""

import math
import re
from collections import Counter, defaultdict
from urllib.parse import urljoin, urlsplit

import numpy as np
import pytest
from lakewarden.llm import search
from lakewarden.llm.search import top_k
from lakewarden.llm.urls import alias_edges, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("size", [1.0, 1e9, 1e300])
def test_top_k(spark, monkeypatch, size):
    monkeypatch.setattr(search, "PRODUCT", 50)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=4) * size).tolist()) for i in range(60)]
    rows += [(i, rows[0][1]) for i in range(60, 90)]
    odd = [(90, None), (91, [1.0, None, 0.0, 0.0]), (92, [math.nan] * 4), (93, [math.inf, 0.0, 0.0, 0.0]), (None, [1.0] * 4), (94, [1.0]), (95, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").repartition(3)
    found = defaultdict(list)
    for row in sorted(top_k(vectors, vectors.filter("vec_id % 20 = 0"), 4).collect(), key=lambda row: row.rank):
        found[row.query_id].append((row.vec_id, row.score))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    limit = (1 << 63) - 1
    for query in range(0, 90, 20):
        scores = [(-max(-limit, min(limit, sum(a * b for a, b in zip(whole[query], v)))), i) for i, v in whole.items() if i != query]
        assert found[query] == [(i, -score) for score, i in sorted(scores)[:4]]
    assert set(found) == {0, 20, 40, 60, 80}


def test_top_k_with_few_candidates(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, vector array<double>")
    assert [tuple(row) for row in top_k(vectors, vectors.filter("vec_id = 0"), 5).collect()] == [(0, 1, 1, 131072)]
    assert top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


RULES = [("org", "/", "allow"), ("bad.example.com", "/", "block"), ("example.com", "/ok", "allow"), ("example.com", "/", "block")]


def test_url_rules_and_aliases(spark):
    link = '<LINK href="{}" rel=canonical>'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://EXAMPLE.com/no?x#y", ""), (2, "https://a.example.com/ok/1", link.format("http://bad.example.com/z")),
        (3, "http://net.example/one", refresh.format("http://mid.example/two")), (4, "http://mid.example/two", link.format("http://bad.example.com/")),
        (5, "http://alone.example/x", None), (6, None, None), (7, "no scheme", link.format("/x")), (8, "http://my.org/x", link.format("http://mid.example/two")),
        (9, "http://mid.example/two#part", ""), (5, "http://alone.example/x", None), (10, "http://notexample.com", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = Counter(map(tuple, judge_urls(table, rules).collect()))
    assert found == Counter([
        (1, "example.com", "/no", "example.com/", "block"), (2, "a.example.com", "/ok/1", "example.com/ok", "allow"),
        (3, "net.example", "/one", None, "block"), (4, "mid.example", "/two", None, "block"), (5, "alone.example", "/x", None, "allow"),
        (6, "", "", None, "allow"), (7, "", "", None, "allow"), (8, "my.org", "/x", "org/", "allow"), (9, "mid.example", "/two", None, "block"),
        (5, "alone.example", "/x", None, "allow"), (10, "notexample.com", "", None, "allow"),
    ])
    moved = spark.createDataFrame([("http://alone.example/x", "http://bad.example.com/new")], "from_url string, to_url string")
    assert {row.verdict for row in judge_urls(table, rules, moved).filter("page_id = 5").collect()} == {"block"}
    assert judge_urls(table.limit(0), rules).count() == 0


def test_relative_links_lead_to_aliases(spark):
    page = "http://a.example/x/y/page?q=1"
    targets = [
        "page2.html", "?id=3", "../a", "../../../b/./c/..", "/out?u=https://x.org", "/m/../n", "//b.example/z", "https://c.example/../k", "#top",
        "mailto:me?u=http://x.org", "./?p=../r",
    ]
    rows = [(page, f'<link rel="canonical" href="{target}">') for target in targets]
    rows += [("http://bare.example", '<meta http-equiv="refresh" content="0; url=next">'), (page, '<base href="/other/"><link rel="canonical" href="z">')]
    edges = alias_edges(spark.createDataFrame(rows, "url string, html string").coalesce(1)).collect()
    assert [row.b for row in edges] == [urljoin_address(url, html) for url, html in rows]


def urljoin_address(url, html):
    """The address that the standard library finds for the link in ``html``."""
    base, *more = re.findall(r"""(?:href="|url=)([^">]+)""", html)
    found = urlsplit(urljoin(urljoin(url, base), *more) if more else urljoin(url, base))
    return found.netloc + found.path + (f"?{found.query}" if found.query else "") if found.netloc else None


def expected_targets(sizes, weights, share):
    """Share out by weight and cut off, again and again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[name] for name in free)
        over = {name for name in free if left * weight[name] / total > 2 * sizes[name]}
        if not over:
            return target | {name: left * weight[name] / total for name in free}
        target |= {name: 2 * sizes[name] for name in over}
        left -= sum(2 * sizes[name] for name in over)
        free -= over
    return target

"""Estimates stay within their error bounds; graph jobs equal brute-force answers."""

import os
import time

import numpy as np
import pytest

import oracle
from lexlink.operators import graph
from lexlink.plans import duck
from lexlink.plans import links, titles
from lexlink.session import checkpoint_root

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def duck_con():
    return oracle.duck_connection(oracle.data_dir(SCALE))


def _exact(con, sql):
    return dict(con.sql(sql).fetchall())


def test_distinct_estimates(spark, duck_con):
    d = oracle.data_dir(SCALE)
    words = duck_con.sql(f"WITH {duck.TITLE_WORDS_CTE} SELECT count(*) FROM title_counts").fetchall()[0][0]
    est = titles.approx_distinct_words(spark, d).first().distinct_words
    assert abs(est - words) <= 0.02 * words
    pages = duck_con.sql(f"WITH {duck.LINKS_CTE} SELECT count(DISTINCT dst) FROM edges").fetchall()[0][0]
    est = links.approx_distinct_linked_pages(spark, d).first().linked_pages
    assert abs(est - pages) <= 0.02 * pages


def _check_quantiles(rows, values):
    values = np.sort(np.array(values))
    n = len(values)
    assert {q for q, _ in rows} == {0.5, 0.9, 0.99, 0.999}
    for q, v in rows:
        assert np.sum(values < v) <= (q + 0.01) * n
        assert np.sum(values <= v) >= (q - 0.01) * n


def test_quantile_estimates(spark, duck_con):
    d = oracle.data_dir(SCALE)
    counts = [c for (c,) in duck_con.sql(f"WITH {duck.TITLE_WORDS_CTE} SELECT cnt FROM title_counts").fetchall()]
    _check_quantiles([(r.q, r.cnt) for r in titles.approx_word_count_quantiles(spark, d).collect()], counts)
    degrees = [c for (c,) in duck_con.sql(f"WITH {duck.LINKS_CTE} SELECT cnt FROM pages").fetchall()]
    _check_quantiles([(r.q, r.cnt) for r in links.approx_in_degree_quantiles(spark, d).collect()], degrees)


def _check_heavy(got, exact):
    total = sum(exact.values())
    for key, cnt in exact.items():
        if cnt >= 0.001 * total:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.0005 * total
        assert abs(est - exact[key]) <= 0.1 * exact[key]


def test_heavy_hitter_estimates(spark, duck_con):
    d = oracle.data_dir(SCALE)
    _check_heavy({r.word: r.est for r in titles.approx_top_titles(spark, d).collect()},
                 _exact(duck_con, f"WITH {duck.TITLE_WORDS_CTE} SELECT word, cnt FROM title_counts"))
    _check_heavy({r.page_id: r.est for r in links.approx_top_popular_links(spark, d).collect()},
                 _exact(duck_con, f"WITH {duck.LINKS_CTE} SELECT dst, count(*) FROM edges GROUP BY dst"))


def _edges_df(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint")


def _nodes_df(spark, nodes):
    return spark.createDataFrame([(n,) for n in nodes], "page_id bigint")


def _power_iteration(nodes, edges, d=0.85):
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    s = np.array([idx[a] for a, _ in edges], dtype=int)
    t = np.array([idx[b] for _, b in edges], dtype=int)
    out = np.bincount(s, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        contrib = np.bincount(t, weights=r[s] / out[s], minlength=n) if len(edges) else np.zeros(n)
        new = (1 - d) / n + d * (contrib + r[out == 0].sum() / n)
        if np.abs(new - r).max() < 1e-16:
            break
        r = new
    return {p: r[idx[p]] for p in nodes}


def test_pagerank_matches_power_iteration(spark):
    # Repeated links weigh double; page 5 links only to itself; 6 and 7 are dangling.
    edges = [(1, 2), (1, 3), (1, 3), (2, 3), (2, 4), (3, 4), (3, 9), (5, 5), (6, 2), (4, 1), (9, 6)]
    nodes = [1, 2, 3, 4, 5, 6, 7, 9]
    got = {r.page_id: r.score for r in graph.pagerank(_nodes_df(spark, nodes), _edges_df(spark, edges)).collect()}
    want = _power_iteration(nodes, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for p in nodes:
        assert abs(got[p] - want[p]) <= 1e-3 * want[p]


def test_components_match_union_find(spark):
    rng = np.random.default_rng(7)
    nodes = list(range(300))
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 300, size=(260, 2))]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain
    nodes += list(range(400, 461))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    got = {r.page_id: r.component
           for r in graph.connected_components(_nodes_df(spark, nodes), _edges_df(spark, edges)).collect()}
    assert got == {n: find(n) for n in nodes}


def test_hop_distances_small_graph(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 6), (4, 4)]
    seeds = spark.createDataFrame([(1,), (42,)], "page_id bigint")
    got = {r.page_id: r.hops for r in graph.hop_distances(seeds, _edges_df(spark, edges)).collect()}
    assert got == {1: 0, 42: 0, 2: 1, 3: 2, 4: 3}
    none = spark.createDataFrame([], "page_id bigint")
    assert graph.hop_distances(none, _edges_df(spark, edges)).count() == 0


def test_hop_distances_deep_chain(spark):
    # 20 hops exercise the periodic collapse of the reached set; 5 -> 0 closes a cycle.
    edges = _edges_df(spark, [(i, i + 1) for i in range(20)] + [(5, 0)])
    seeds = spark.createDataFrame([(0,)], "page_id bigint")
    got = {r.page_id: r.hops for r in graph.hop_distances(seeds, edges).collect()}
    assert got == {i: i for i in range(21)}


def test_finished_rounds_leave_the_disk(spark):
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    edges = [(a, (a * 7 + 1) % 50) for a in range(50)] + [(a, a // 2) for a in range(50)]
    rounds = graph._Rounds(spark)
    for _ in range(5 * graph.FREE_EVERY):
        kept = rounds.keep(_edges_df(spark, edges))
    for _ in range(100):  # Spark deletes in the background
        left = set(os.listdir(folder)) - before
        if len(left) <= 2 * graph.FREE_EVERY:
            break
        time.sleep(0.1)
    assert len(left) <= 2 * graph.FREE_EVERY and kept.count() == 100


def test_hop_distances_deal_links_by_source(spark, monkeypatch):
    monkeypatch.setattr(graph, "FRONTIER_BROADCAST_ROWS", 0)
    monkeypatch.setattr(graph, "LINKS_PER_SPLIT", 5)
    edges = [(0, b) for b in range(1, 40)] + [(b, b + 100) for b in range(1, 40)] + [(139, 0), (500, 501)]
    seeds = spark.createDataFrame([(0,)], "page_id bigint")
    got = {r.page_id: r.hops for r in graph.hop_distances(seeds, _edges_df(spark, edges)).collect()}
    assert got == {0: 0, **{b: 1 for b in range(1, 40)}, **{b + 100: 2 for b in range(1, 40)}}


def test_component_rounds_see_two_links_a_page(spark, monkeypatch):
    seen, labels = [], graph._star_labels
    monkeypatch.setattr(graph, "_star_labels", lambda edges, n: seen.append(edges.count()) or labels(edges, n))
    edges = [(a, b) for a in range(30) for b in range(30)] + [(a, a + 1) for a in range(40, 44)] + [(44, 7)]
    nodes = [*range(30), *range(40, 46)]
    got = {r.page_id: r.component
           for r in graph.connected_components(_nodes_df(spark, nodes), _edges_df(spark, edges)).collect()}
    assert got == {n: 45 if n == 45 else 0 for n in nodes}
    assert max(seen) <= 2 * len(nodes)


def test_large_core_needs_no_colouring(spark, monkeypatch):
    monkeypatch.setattr(graph, "_largest_by_colour", None)
    edges = [(a, (a + 1) % 9) for a in range(9)] + [(20, 0), (3, 30), (20, 40), (50, 51), (51, 50)]
    nodes = sorted({page for edge in edges for page in edge})
    got = {r.page_id: r.part for r in graph.bow_tie(_nodes_df(spark, nodes), _edges_df(spark, edges)).collect()}
    assert got == {**{a: "core" for a in range(9)}, 20: "in", 30: "out", 40: "tendril", 50: "island", 51: "island"}

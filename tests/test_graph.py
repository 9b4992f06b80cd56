"""Graph jobs against brute force: union-find for clusters, dense power iteration for PageRank."""

from __future__ import annotations

import numpy as np

from tests.compare import duck
from vitrine.operators import graph, sessions
from vitrine.operators.sequences import global_position
from vitrine.plans import jobs
from vitrine.sources.tables import read_source


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for cid, device, email in rows:
        parent.setdefault(cid, cid)
        keys = []
        if device is not None:
            keys.append(("d", device))
        if email is not None:
            keys.append(("e", email.strip().lower()))
        for k in keys:
            if k in owner:
                union(owner[k], cid)
            else:
                owner[k] = cid
    clusters = {c: find(c) for c in parent}
    sizes = {}
    for c, root in clusters.items():
        sizes[root] = sizes.get(root, 0) + 1
    return {c: (root, sizes[root]) for c, root in clusters.items()}


def test_identity_clusters_match_union_find(spark, odd):
    rows = duck(odd).execute("SELECT customer_id, device_id, email FROM shop_customers").fetchall()
    want = _union_find_clusters(rows)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters_job(spark, odd).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_identity_clusters_follow_long_chains(spark):
    # made-up register for the test: a chain linked alternately by device and by e-mail case variants
    rows = [(i, f"dev{i // 2}", f" User{(i + 1) // 2}@Mail " if i % 3 else f"user{(i + 1) // 2}@mail")
            for i in range(40)] + [(100, None, None)]
    df = spark.createDataFrame(rows, "customer_id long, device_id string, email string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in graph.customer_identity_clusters(df).collect()}
    assert got == _union_find_clusters(rows)


def test_components_join_a_long_chain(spark):
    chain = [(i * 7919 % 501, (i + 1) * 7919 % 501) for i in range(500)]  # 501 nodes in shuffled order
    got = graph.star_components(spark.createDataFrame(chain + [(900, 901)], "a long, b long"), "a", "b").collect()
    assert {r.node: r.label for r in got} == {i: 0 for i in range(501)} | {900: 900, 901: 900}
    assert len(got) == 503


def _dense_pagerank(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
        out[idx[u]] += w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark, odd):
    pairs = sessions.viewed_next_pairs(read_source(spark, odd, "shop_click_events"))
    edges = [(r.from_product, r.to_product, r.steps) for r in pairs.collect()]
    want = _dense_pagerank(edges)
    rows = jobs.product_view_rank_job(spark, odd).collect()
    got = {r.product_id: r.rank for r in rows}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9
    order = sorted(rows, key=lambda r: r.position)
    assert [r.position for r in order] == list(range(1, len(rows) + 1))
    keys = [(-r.rank, r.product_id) for r in order]
    assert keys == sorted(keys)


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 101 AS score")
    from pyspark.sql import functions as F
    rows = global_position(df, [F.col("score").desc(), F.col("id").asc()], partitions=7).collect()
    ordered = sorted(rows, key=lambda r: (-r.score, r.id))
    assert [r.position for r in ordered] == list(range(1, 1001))


def test_pagerank_settles_in_few_rounds(spark):
    # every node passes its rank on, so that without scaling the total takes over 140 rounds to settle
    edges = spark.createDataFrame([(i, (i * k + 1) % 50, k) for i in range(50) for k in (2, 3, 7)],
                                  "from_product long, to_product long, steps long")
    ranks = {r.node: r.rank for r in graph.pagerank(edges, max_rounds=80).collect()}
    dense = np.zeros((50, 50))
    for e in edges.collect():
        dense[e.to_product, e.from_product] += e.steps / 12
    want = np.linalg.solve(np.eye(50) - 0.85 * dense, np.full(50, 0.15 / 50))
    assert max(abs(ranks[i] - want[i]) for i in range(50)) < 1e-10

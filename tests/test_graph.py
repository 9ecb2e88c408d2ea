"""Graph operators against brute-force computations on small built graphs."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict, deque

import pytest

from recordkit.operators import graph

# A few chains, a star, a cycle, a self-loop and an isolated edge.
EDGES = [(1, 2), (2, 3), (3, 4), (10, 11), (11, 10), (20, 21), (20, 22), (20, 23), (23, 24),
         (30, 30), (40, 41), (5, 1), (6, 5), (7, 6), (8, 7), (9, 8), (50, 9)]


def random_edges(n_nodes=60, n_edges=90, seed=3):
    rnd = random.Random(seed)
    return sorted({(rnd.randrange(n_nodes), rnd.randrange(n_nodes)) for _ in range(n_edges)})


def edge_df(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


@pytest.mark.parametrize("edges", [EDGES, random_edges()])
def test_connected_components_match_union_find(spark, edges):
    out = graph.connected_components(edge_df(spark, edges), "src", "dst", "v", "c")
    assert {r.v: r.c for r in out.collect()} == brute_components(edges)


def brute_pagerank(edges, d=0.85, iters=300):
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(r[v] for v in nodes if not out[v])
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for u in nodes:
            for v in out[u]:
                new[v] += d * r[u] / len(out[u])
        r = new
    return r


@pytest.mark.parametrize("edges", [random_edges()])
def test_pagerank_matches_power_iteration(spark, edges):
    out = {r.v: r.s for r in graph.pagerank(edge_df(spark, edges), "src", "dst", "v", "s"
                                             ).collect()}
    want = brute_pagerank(edges)
    assert out.keys() == want.keys()
    assert abs(sum(out.values()) - 1.0) < 1e-9
    assert all(abs(out[v] - want[v]) < 1e-9 for v in want)


def test_pagerank_of_a_chain_takes_a_round_per_vertex(spark):
    chain = [(k, k + 1) for k in range(12)]
    out = {r.v: r.s for r in graph.pagerank(edge_df(spark, chain), "src", "dst", "v", "s", max_iter=14).collect()}
    want = brute_pagerank(chain)
    assert out.keys() == want.keys() and all(abs(out[v] - want[v]) < 1e-9 for v in want)


def brute_hops(edges, target):
    back = defaultdict(set)
    for a, b in set(edges):
        back[b].add(a)
    dist, queue = {target: 0}, deque([target])
    while queue:
        v = queue.popleft()
        for u in back[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                queue.append(u)
    return dist


@pytest.mark.parametrize("edges,target", [(EDGES, 1), (random_edges(), 7)])
def test_hops_match_breadth_first_search(spark, edges, target):
    t = spark.createDataFrame([(target,)], "t long")
    out = graph.hops_to_target(edge_df(spark, edges), "src", "dst", t, "v", "h")
    assert {r.v: r.h for r in out.collect()} == brute_hops(edges, target)


def test_co_targets_match_all_pairs(spark):
    edges = random_edges(30, 80)
    by_src = defaultdict(set)
    for a, b in edges:
        by_src[a].add(b)
    want = defaultdict(int)
    for targets in by_src.values():
        for a, b in itertools.combinations(sorted(targets), 2):
            want[(a, b)] += 1
    out = graph.co_targets(edge_df(spark, edges), "src", "dst")
    assert {(r.a, r.b): r.together for r in out.collect()} == dict(want)


def test_degrees_count_distinct_neighbours(spark):
    edges = [(1, 2), (1, 2), (1, 3), (3, 1), (4, 4)]
    out = {r.node: (r.out_degree, r.in_degree)
           for r in graph.degrees(edge_df(spark, edges), "src", "dst").collect()}
    assert out == {1: (2, 1), 2: (0, 1), 3: (1, 1), 4: (1, 1)}

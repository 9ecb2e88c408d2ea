"""As-of joins, typing slips, triangles and ranked search against plain loops over all pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from recordkit.operators import graph, similar
from recordkit.plans import search
from recordkit.sources import read_lines


def latest(entries: list[tuple], key, at) -> tuple | None:
    return max((e for e in entries if e[0] == key and e[1] <= at), key=lambda e: e[1], default=None)


def one_step(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_more_frequent_neighbours_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = {"".join(rng.choice("abé🙂") for _ in range(rng.randint(0, 4))): rng.randint(1, 6) for _ in range(120)}
    want = {}
    for a, n in texts.items():
        better = [(-m, b) for b, m in texts.items() if m > n and one_step(a, b)]
        if better:
            want[a] = (n, min(better, key=lambda x: (x[0], x[1].encode()))[1], -min(better)[0])
    table = spark.createDataFrame(list(texts.items()), "address string, lines long")
    rows = similar.more_frequent_neighbours(table, "address", "lines").collect()
    assert {r.address: tuple(r[1:]) for r in rows} == want and len(rows) == len(want)


def test_neighbours_are_never_sent_whole_to_all_tasks(spark, capsys):
    table = spark.createDataFrame([("ab", 2), ("a", 1)], "address string, lines long")
    similar.more_frequent_neighbours(table, "address", "lines").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_triangles_equal_all_triples(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(90)] + [(0, k) for k in range(40)] + [(3, 3)]
    links = {frozenset(e) for e in edges if e[0] != e[1]}
    near = defaultdict(set)
    for a, b in map(tuple, links):
        near[a].add(b)
        near[b].add(a)
    want = {}
    for node, own in near.items():
        n = sum(frozenset(p) in links for p in itertools.combinations(own, 2))
        want[node] = (len(own), n, n / math.comb(len(own), 2) if len(own) > 1 else None)
    rows = graph.triangles(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: tuple(r[1:]) for r in rows} == want


def test_search_equals_a_plain_scorer(spark):
    # Made-up lines: equal documents for ties, upper case, repeats, and one without words.
    texts = {"b.txt": "Sun sun rain", "a.txt": "sun SUN Rain", "c.txt": "rain " * 9, "d.txt": "snow", "e.txt": " \t"}
    lines = spark.createDataFrame([(f"/x/{d}", k, part) for d, t in texts.items() for k, part in
                                   enumerate([t, ""])], "path string, offset long, line string")
    docs = {d: Counter(t.lower().split()) for d, t in texts.items() if t.split()}
    mean = sum(sum(c.values()) for c in docs.values()) / len(docs)
    want = []
    for query in ("SUN rain", "rain rain", "hail", "snow hail"):
        scores = {}
        for doc, c in docs.items():
            for word in query.lower().split():
                df = sum(word in x for x in docs.values())
                if c[word]:
                    scores[doc] = scores.get(doc, 0) + math.log(1 + (len(docs) - df + 0.5) / (df + 0.5)) * 2.2 * c[
                        word] / (c[word] + 0.3 + 0.9 * sum(c.values()) / mean)
        best = sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:2]
        want += [(query, k, doc, pytest.approx(s)) for k, (doc, s) in enumerate(best, 1)]
    rows = search.ranked_search(lines, ["SUN rain", "rain rain", "hail", "snow hail"], 2).collect()
    assert sorted(map(tuple, rows), key=lambda r: (r[0], r[1])) == sorted(want, key=lambda r: (r[0], r[1]))

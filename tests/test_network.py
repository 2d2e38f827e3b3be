"""Graph jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from railpulse.operators import network
from railpulse.sources.tables import read_movements

SCALES = ["sf0.01", "odd"]


def _movements(spark, scale):
    return read_movements(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))


def brute_renames(rows):
    nodes, nxt = set(), {}
    for t, c in rows:
        if t is not None:
            nodes.add(t)
        if c is not None:
            nodes.add(c)
        if t is not None and c is not None and t != c:
            nxt[t] = min(c, nxt.get(t, c))
    out = {}
    for x in nodes:
        path, seen = [x], {x: 0}
        while path[-1] in nxt:
            y = nxt[path[-1]]
            if y in seen:
                cycle = path[seen[y]:]
                final = min(cycle)
                out[x] = (final, path.index(final))
                break
            seen[y] = len(path)
            path.append(y)
        else:
            out[x] = (path[-1], len(path) - 1)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_renames_match_brute_force(spark, scale):
    movements = _movements(spark, scale)
    want = brute_renames([(r.train_id, r.current_train_id) for r in movements.select("train_id", "current_train_id").collect()])
    got = {r.train_id: (r.final_train_id, r.hops) for r in network.resolve_train_renames(movements).collect()}
    assert got == want


def test_renames_with_cycles_and_chains(spark):
    # made-up identity changes for the test: a chain into a cycle, a plain chain, a two-cycle
    pairs = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "B"), ("E", "F"), ("F", "G"), ("X", "Y"), ("Y", "X"), ("X", "Z")]
    df = spark.createDataFrame(pairs, "train_id string, current_train_id string")
    got = {r.train_id: (r.final_train_id, r.hops) for r in network.resolve_train_renames(df).collect()}
    assert got == brute_renames(pairs)


def brute_components(nodes, edges):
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
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, scale):
    movements = _movements(spark, scale)
    pairs = [(r.loc_stanox, r.next_report_stanox) for r in movements.select("loc_stanox", "next_report_stanox").collect()]
    nodes = {x for p in pairs for x in p if x is not None}
    edges = [(a, b) for a, b in pairs if a is not None and b is not None and a != b]
    got = {r.stanox: (r.component, r.component_size) for r in network.location_network_components(movements).collect()}
    assert got == brute_components(nodes, edges)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_pagerank_matches_power_iteration(spark, scale):
    movements = _movements(spark, scale)
    pairs = [(r.loc_stanox, r.next_report_stanox) for r in movements.select("loc_stanox", "next_report_stanox").collect()]
    nodes = sorted({x for p in pairs for x in p if x is not None})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    has_out = out > 0
    transition = np.zeros_like(w)
    transition[has_out] = w[has_out] / out[has_out, None]
    s = np.full(n, 1.0 / n)
    for _ in range(500):
        s = 0.15 / n + 0.85 * (s @ transition + s[~has_out].sum() / n)
    got = {r.stanox: r.score for r in network.location_importance_rank(movements).collect()}
    assert set(got) == set(nodes)
    for name, i in index.items():
        assert abs(got[name] - s[i]) <= 0.001 * s[i]


def test_long_chain_is_one_component(spark):
    # made-up chain of 301 locations
    pairs = [(f"{k:05d}", f"{k + 1:05d}") for k in range(300)]
    df = spark.createDataFrame(pairs, "loc_stanox string, next_report_stanox string")
    got = network.location_network_components(df).collect()
    assert len(got) == 301 and {(r.component, r.component_size) for r in got} == {("00000", 301)}


def test_unconverged_scores_raise(spark):
    df = spark.createDataFrame([("1", "2"), ("2", "3"), ("3", "1"), ("3", "2")], "loc_stanox string, next_report_stanox string")
    with pytest.raises(RuntimeError, match="not converged"):
        network.location_importance_rank(df, max_rounds=5)

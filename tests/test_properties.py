"""Random small graphs against brute force: counts, listings, cliques, trusses, communities,
suggestions and estimators run at full sampling rate."""

from __future__ import annotations

import collections
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import adjacency, arcs_df, brute_cliques, simple
from trigon.operators import approx, cliques, communities, metrics, suggest, triangles, truss

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Pairs over a small id range so that triangles and cliques are common; ids are spread out
# and include values above 2^32 so the rank order differs from the id order.
IDS = [3, 17, 2**33 + 5, 42, 7, 2**35, 99, 1, 64, 250, 11, 5]
pairs = st.lists(st.tuples(st.sampled_from(IDS), st.sampled_from(IDS)), min_size=0, max_size=45)


def brute_truss_numbers(edges):
    out, cur, k = {}, set(edges), 3
    while cur:
        while True:
            adj = adjacency(cur)
            low = {(u, v) for u, v in cur if len(adj[u] & adj[v]) < k - 2}
            if not low:
                break
            out.update({e: k - 1 for e in low})
            cur -= low
        k += 1
    return out


def brute_communities(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, c in brute_cliques(edges, 3):
        es = [(a, b), (a, c), (b, c)]
        for e in es[1:]:
            parent[find(e)] = find(es[0])
    groups = collections.defaultdict(set)
    for e in list(parent):
        groups[find(e)].add(e)
    out = set()
    for g in groups.values():
        first, nodes = min(g), {x for e in g for x in e}
        out |= {(first[0], first[1], n, len(nodes)) for n in nodes}
    return out


@SETTINGS
@given(pairs)
def test_triangle_figures_match_brute_force(spark, ps):
    arcs = arcs_df(spark, ps, both=False)
    e = simple(ps)
    tri = brute_cliques(e, 3)
    assert triangles.triangle_count(arcs).first()["triangles"] == len(tri)
    got = sorted(tuple(r) for r in triangles.triangle_list_canonical(arcs).collect())
    assert got == sorted(tri)
    per_node = collections.Counter(x for t in tri for x in t)
    nodes = {r.node: r.triangles for r in triangles.node_triangle_counts(arcs).collect()}
    assert nodes == {n: per_node.get(n, 0) for n in adjacency(e)}
    apex = triangles.apex_triangle_counts(arcs).agg({"triangles": "sum"}).first()[0] or 0
    assert apex == len(tri)
    support = collections.Counter(p for t in tri for p in itertools.combinations(t, 2))
    es = {(r.u, r.v): r.support for r in triangles.edge_triangle_support(arcs).collect()}
    assert es == {p: support.get(p, 0) for p in e}


@SETTINGS
@given(pairs)
def test_total_ignores_direction_repeats_and_order(spark, ps):
    base = triangles.triangle_count(arcs_df(spark, ps, both=False)).first()[0]
    mixed = [(b, a) for a, b in reversed(ps)] + ps[: len(ps) // 2]
    assert triangles.triangle_count(arcs_df(spark, mixed, both=False)).first()[0] == base


@SETTINGS
@given(pairs)
def test_cliques_match_brute_force(spark, ps):
    arcs = arcs_df(spark, ps, both=False)
    e = simple(ps)
    got = {r.k: r.cliques for r in cliques.k_clique_counts(arcs).collect()}
    assert got == {k: len(brute_cliques(e, k)) for k in (3, 4, 5)}
    apex = cliques.apex_four_clique_counts(arcs).agg({"cliques": "sum"}).first()[0] or 0
    assert apex == len(brute_cliques(e, 4))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs)
def test_truss_and_communities_match_brute_force(spark, ps):
    arcs = arcs_df(spark, ps, both=False)
    e = simple(ps)
    tn = brute_truss_numbers(e)
    assert {(r.u, r.v): r.truss for r in truss.truss_numbers(arcs).collect()} == tn
    assert {(r.u, r.v) for r in truss.k_truss(arcs, k=4).collect()} == {p for p, k in tn.items() if k >= 4}
    assert set(map(tuple, communities.triangle_communities(arcs).collect())) == brute_communities(e)


@SETTINGS
@given(pairs, st.integers(min_value=1, max_value=3), st.integers(min_value=2, max_value=6))
def test_friend_suggestions_match_brute_force(spark, ps, k, max_degree):
    arcs = arcs_df(spark, ps, both=False)
    e = simple(ps)
    adj = adjacency(e)
    want = set()
    for u in adj:
        common = collections.Counter(
            v for w in adj[u] if len(adj[w]) <= max_degree for v in adj[w] if v != u and v not in adj[u])
        ranked = sorted(common.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        want |= {(u, i + 1, v, c) for i, (v, c) in enumerate(ranked)}
    got = set(map(tuple, suggest.friend_of_friend_candidates(arcs, k=k, max_degree=max_degree).collect()))
    assert got == want


@SETTINGS
@given(pairs)
def test_estimators_are_exact_at_full_rate(spark, ps):
    arcs = arcs_df(spark, ps, both=False)
    e = simple(ps)
    t = len(brute_cliques(e, 3))
    assert approx.approx_triangle_count(arcs, p=1.0, seed=7).first()[0] == t
    local = {r.node: r.triangles_estimate for r in approx.approx_local_triangle_counts(arcs, p=1.0, seed=7).collect()}
    exact = {r.node: float(r.triangles) for r in triangles.node_triangle_counts(arcs).collect()}
    assert local == exact
    want = metrics.global_transitivity(arcs).first()["transitivity"]
    got = approx.approx_transitivity(arcs, draws=200_000, seed=7).first()[0]
    assert abs(got - want) <= 0.05 * want

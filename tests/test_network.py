from collections import defaultdict, deque

from conftest import data_dir
from transit_dw.operators.graph import connected_components, hops_from
from transit_dw.plans import network as NW
from transit_dw.sources.operational import Sources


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
    return {n: find(n) for n in nodes}


def brute_hops(start, nodes, edges):
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    dist = {start: 0} if start in nodes else {}
    q = deque(dist)
    while q:
        v = q.popleft()
        for w in out[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return dist


def test_components_on_a_long_chain_and_isolated_nodes(spark):
    nodes = list(range(1, 41))
    edges = [(i + 1, i) for i in range(1, 30)] + [(35, 33), (33, 34)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.component for r in got.collect()} == brute_components(nodes, edges)


def test_hops_on_a_small_directed_graph(spark):
    nodes = list(range(1, 9))
    edges = [(1, 2), (2, 3), (3, 1), (1, 4), (4, 3), (5, 6), (3, 7), (7, 7)]
    got = hops_from(1, spark.createDataFrame([(n,) for n in nodes], "node long"),
                    spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.hops for r in got.collect()} == brute_hops(1, nodes, edges)


def test_network_jobs_match_brute_force_on_tables(spark):
    s = Sources(spark, data_dir("sf0.001"))
    nodes = {r.address_id for r in s.address.select("address_id").collect()}
    edges = [(r.origin_id, r.destination_id) for r in s.route.select("origin_id", "destination_id").collect()
             if r.origin_id in nodes and r.destination_id in nodes]
    comp = brute_components(nodes, edges)
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    got = {r.address_id: (r.component, r.size) for r in NW.stop_network_components(s.route, s.address).collect()}
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}
    hops = {r.address_id: r.hops for r in NW.hops_from_hub(s.route, s.address).collect()}
    assert hops == brute_hops(1, nodes, edges)

"""Graph operators against brute-force versions on small graphs the tests build."""

import random

from quaywise.operators.graph import components, connected_components, pagerank


def _components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for item, via in links:
        find(item)
        if via in by_via:
            a, b = find(item), find(by_via[via])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_via[via] = item
    groups = {}
    for item in parent:
        groups.setdefault(find(item), []).append(item)
    return {i: min(g) for g in groups.values() for i in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    links = [(f"N{rng.randrange(60):02d}", f"v{rng.randrange(45)}") for _ in range(80)]
    links += [("LONE", "solo"), ("A", "x"), ("B", "x"), ("B", "y"), ("C", "y")]
    df = spark.createDataFrame(links, "item string, via string")
    got = {r.item: r.label for r in connected_components(df).collect()}
    assert got == _components(links)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(f"C{i:04d}", f"C{i + 1:04d}") for i in range(300)]
    star = [("S0", f"T{i}") for i in range(50)]
    got = components(spark.createDataFrame(chain + star + [("X", "X")], "a string, b string")).collect()
    assert {r.label for r in got if r.node.startswith("C")} == {"C0000"}
    assert {r.label for r in got if r.node[0] in "ST"} == {"S0"}
    assert len(got) == 301 + 51 + 1


def test_pagerank_matches_dense_power_iteration(spark):
    nodes = [f"P{i}" for i in range(12)]
    rng = random.Random(3)
    edges = [(rng.choice(nodes[:9]), rng.choice(nodes), float(rng.randint(1, 5))) for _ in range(30)]
    out = {u: sum(w for s, _, w in edges if s == u) for u in nodes}
    want = dict.fromkeys(nodes, 1 / 12)
    for _ in range(400):
        loose = sum(want[u] for u in nodes if not out[u])
        want = {v: 0.5 / 12 + 0.5 * (loose / 12 + sum(want[s] * w / out[s] for s, d, w in edges if d == v)) for v in nodes}
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.score for r in pagerank(ndf, spark.createDataFrame(edges, "src string, dst string, w double"), damping=0.5).collect()}
    assert all(abs(got[n] - want[n]) < 1e-8 for n in nodes)

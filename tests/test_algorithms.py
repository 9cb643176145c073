import random

import numpy as np
import pandas as pd

from newsriver.operators import graph, neighbours
from newsriver.operators.textrank import pagerank_tokens


def test_exact_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(60, 8)).astype("float32")
    vecs[5] = vecs[4]  # identical vectors under different ids are ordinary neighbours
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id bigint, embedding array<float>")
    got = neighbours.exact(df, k=5, block=16).toPandas().sort_values(["id", "rank"])
    u = vecs.astype("float64") / np.linalg.norm(vecs.astype("float64"), axis=1, keepdims=True)
    sims = u @ u.T
    for i in range(len(vecs)):
        order = sorted((j for j in range(len(vecs)) if j != i), key=lambda j: (-sims[i, j], j))[:5]
        row = got[got.id == i]
        assert list(row.other_id) == order
        assert np.allclose(row.similarity, sims[i, order])



def test_exact_search_does_not_copy_vectors_for_each_tile(spark):
    df = spark.range(40).selectExpr("id", "array(sin(id), cos(id)) embedding")
    plan = neighbours.exact(df, k=2, block=4)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan


def test_rows_of_a_key_are_compared_with_each_other_only(spark):
    rng = np.random.default_rng(5)
    vecs, keys = rng.normal(size=(90, 6)), rng.choice(["a", "b", "c"], 90, p=[0.7, 0.2, 0.1])
    df = spark.createDataFrame([(str(key), i, v.tolist()) for i, (key, v) in enumerate(zip(keys, vecs))], "key string, id long, vec array<double>")
    got = neighbours.merge_top(neighbours.mutual_pairs(df, 3, block=8), 3).orderBy("id", "rank").collect()
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    want = []
    for i in range(90):
        others = [j for j in np.argsort(-(unit @ unit[i])) if j != i and keys[j] == keys[i]][:3]
        want += [(i, rank, int(j)) for rank, j in enumerate(others, 1)]
    assert [(r.id, r.rank, r.other_id) for r in got] == want

def test_textrank_is_the_fixed_point():
    toks = "a b c a d e e f".split()
    s = pagerank_tokens(toks)
    nodes = sorted(set(toks))
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    adj = np.zeros((n, n))
    for x, y in zip(toks, toks[1:]):
        if x != y:
            adj[idx[x], idx[y]] = adj[idx[y], idx[x]] = 1
    deg = adj.sum(1)
    m = np.where(deg[:, None] > 0, adj / np.maximum(deg[:, None], 1), 0).T
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert np.allclose([s[t] for t in nodes], exact, atol=1e-9)
    assert pagerank_tokens(["solo"]) == {"solo": 0.15000000000000002} or abs(pagerank_tokens(["solo"])["solo"] - 0.15) < 1e-12


def test_connected_components_match_union_find(spark):
    random.seed(5)
    edges = [(f"k{random.randrange(40)}", f"k{random.randrange(40)}") for _ in range(35)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(20)]  # a long chain
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e if e[0] != e[1]}
    members = {}
    for x in nodes:
        members.setdefault(find(x), []).append(x)
    for comp in members.values():
        assert {got[x] for x in comp} == {min(comp)}

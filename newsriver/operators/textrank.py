"""TextRank: PageRank over each document's word-adjacency graph.

Each document's graph is small and self-contained, so the ranking runs inside
``mapInPandas`` over the token arrays Spark produced (no shuffle); numpy does the
power iteration per document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

DAMPING = 0.85
TOL = 1e-12


def pagerank_tokens(tokens, damping: float = DAMPING, tol: float = TOL, max_iter: int = 1000):
    """{token: score} at the fixed point of
    s(v) = (1 - d)/n + d * sum_{u ~ v} s(u)/deg(u) over the undirected adjacency
    graph of consecutive distinct tokens; isolated tokens keep (1 - d)/n."""
    nodes = sorted(set(tokens))
    n = len(nodes)
    if n == 0:
        return {}
    index = {t: i for i, t in enumerate(nodes)}
    edges = set()
    for a, b in zip(tokens, tokens[1:]):
        if a != b:
            i, j = index[a], index[b]
            edges.add((min(i, j), max(i, j)))
    deg = np.zeros(n)
    src, dst = [], []
    for i, j in edges:
        src += [i, j]
        dst += [j, i]
        deg[i] += 1
        deg[j] += 1
    src, dst = np.array(src, dtype=np.int64), np.array(dst, dtype=np.int64)
    s = np.full(n, 1.0 / n)
    base = (1 - damping) / n
    for _ in range(max_iter):
        contrib = np.zeros(n)
        if len(src):
            np.add.at(contrib, dst, s[src] / deg[src])
        new = base + damping * contrib
        if np.abs(new - s).max() < tol:
            s = new
            break
        s = new
    return dict(zip(nodes, s.tolist()))


def rank(docs: DataFrame, k: int = 5) -> DataFrame:
    """(id, rank, keyword, score): the ``k`` best tokens per document, ties by token."""

    def run(batches):
        for pdf in batches:
            ids, ranks, kws, scores = [], [], [], []
            for doc_id, toks in zip(pdf["id"], pdf["tokens"]):
                toks = list(toks) if toks is not None else []
                sc = pagerank_tokens(toks)
                best = sorted(sc.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
                for r, (t, v) in enumerate(best, 1):
                    ids.append(doc_id)
                    ranks.append(r)
                    kws.append(t)
                    scores.append(v)
            yield pd.DataFrame({"id": pd.Series(ids, dtype="int64"), "rank": pd.Series(ranks, dtype="int32"),
                                "keyword": pd.Series(kws, dtype="object"), "score": pd.Series(scores, dtype="float64")})

    return docs.mapInPandas(run, "id bigint, rank int, keyword string, score double")

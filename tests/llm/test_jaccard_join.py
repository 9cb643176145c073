"""Near-duplicate classes against a plain comparison of all pairs. All texts are made up."""

import random
import re

import pytest

from llm import jaccard_join
from llm.jaccard_join import similar_documents

SCHEMA = "doc_id long, text string, component_id string, grams int"


def grams(text, width=4):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def classes(rows, percent=85):
    sets = {i: grams(t) for i, t in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in sets}


def family(rng, size, copies, most):
    base = [f"w{rng.randrange(5000)}" for _ in range(size)]
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randrange(most)):
            words[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
        yield " ".join(words)


@pytest.mark.parametrize("members", [256, 16])
def test_classes_equal_all_pairs(spark, monkeypatch, members):
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", members)
    monkeypatch.setattr(jaccard_join, "GROUP_QUERIES", members)
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "One", "one two", "one  TWO\n", "É é", "é é", "a b c d", "a b c d e"]
    texts += [t for size, copies, most in ((120, 80, 9), (300, 40, 20), (12, 20, 2), (2000, 4, 60)) for t in family(rng, size, copies, most)]
    texts += texts[20:30]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "other", None) for i, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df).collect()}
    assert got == classes(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_copies_among_documents_that_share_boilerplate(spark):
    """Every text shares a third of its n-grams with all others, and has one near copy."""
    rng = random.Random(5)
    shared, rows = [f"s{n}" for n in range(80)], []
    for pair in range(300):
        own = [f"w{rng.randrange(10**6)}" for _ in range(70)]
        rows.append((pair, " ".join(shared + own), None, None))
        own[20], own[50] = "changed", "words"
        rows.append((pair + 300, " ".join(shared + own), None, None))
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: i % 300 for i in range(600)}


@pytest.mark.parametrize("crowd", [1024, 12])
def test_copies_among_documents_made_of_shared_passages(spark, monkeypatch, crowd):
    """Two near copies, and before them many texts that hold half of their passages and others of a common stock."""
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    rng = random.Random(1)
    passages = [[f"p{n}w{k}" for k in range(12)] + ["-"] * 3 for n in range(208)]
    texts = [rng.sample(passages[:8], 4) + rng.sample(passages[8:], 4) for _ in range(3000)] + [passages[:8]] * 2
    words = [[w for passage in text for w in passage] for text in texts]
    words[-1][50] = words[-1][80] = "changed"
    rows = [(i, " ".join(w), None, None) for i, w in enumerate(words)]
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: min(i, 3000) for i in range(3002)}

"""Benchmark items in documents against exact containment of all pairs. All texts are made up."""

import random
import re

import pytest

from llm.decontaminate import PUNCTUATION, drop_leaks, find_leaks


def shingles(text):
    marks = "".join(re.escape(chr(i)) for i in PUNCTUATION.nonzero()[0])
    words = re.sub(f"[{marks}]", " ", text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_equals_all_pairs(spark, block_bytes):
    rng = random.Random(2)
    text = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    items = [text(n) for n in (3, 5, 6, 9, 20, 40, 41, 80, 300)] + [None, "", "?!", "One more, with: marks and (more) words in it."]
    items.append(items[4])
    docs = [None, "", items[0], items[12].upper()]
    for _ in range(80):
        words = rng.choice(items[:9]).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        docs.append(f"{text(rng.randrange(900))} {' '.join(words)}\n{text(5)}")
    benchmark = spark.createDataFrame([(i or None, t, 0) for i, t in enumerate(items)], "item_id long, text string, doc_id int")
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, found int").repartition(3)
    got = {(r.doc_id, r.item_id, r.n_item, r.n_shared) for r in find_leaks(df, benchmark, block_bytes=block_bytes).collect()}
    want = set()
    for d, doc in enumerate(map(shingles, docs)):
        for i, item in enumerate(map(shingles, items)):
            if item and 100 * len(doc & item) >= 80 * len(item):
                want.add((d, i or None, len(item), len(doc & item)))
    assert got == want and len(want) > 30
    kept = drop_leaks(df, benchmark, block_bytes=block_bytes)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(docs))) - {d for d, *_ in want}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text of five words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).collect() == []
    assert find_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []

"""Quality measures against plain Python, and policies on the ledger. All texts are made up."""

import random
import re
from collections import Counter

from llm.quality_rules import MEASURES, ablation, base_policy, filter_documents, ledger, rules, web_policy


def measured(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    grams = Counter(zip(words, words[1:], words[2:]))
    again = [False] * len(words)
    for i in range(len(words) - 2):
        if grams[tuple(words[i : i + 3])] > 1:
            again[i : i + 3] = [True] * 3
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            sum(again), len(lines), len(re.findall("[A-Z]", text or "")))


def test_measures_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", "\n\n", "a", "a a a a", "x y\nx y\n\n x y\nx y", "é ü É\u00a0z", "\r\nA&B <p> ##\r\n", "line\n", "line", "word " * 4000]
    for _ in range(60):
        texts.append("".join(rng.choice(["ab ", "c ", "D\n", "é ", "&", " ", "a b c\n"]) for _ in range(rng.randrange(200))))
    df = spark.createDataFrame([(i % 50, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n_words int, key int").repartition(3)
    got = sorted(tuple(r[:-1]) for r in ledger(df).select("doc_id", *MEASURES, "failures").collect())
    assert got == sorted((i % 50, *measured(t)) for i, t in enumerate(texts))


def test_policies_and_ablation(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    rows = [(1, clean), (2, "too short"), (3, "again and again " * 30), (4, " ".join(f"w{i}&&&" for i in range(80))), (5, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    judged = ledger(df).cache()
    assert {r.doc_id for r in judged.filter(base_policy().keeps()).collect()} == {1, 4}
    assert {r.doc_id for r in judged.filter(web_policy().keeps()).collect()} == {1}
    assert filter_documents(df, web_policy()).collect() == df.filter("doc_id = 1").collect()
    cost = {r.rule: (r.rejected, r.rejected_alone) for r in ablation(judged, web_policy()).collect()}
    assert list(cost) == list(rules())
    assert cost["few_words"] == (2, 2) and cost["repeated_words"] == (1, 1) and cost["symbols"] == (1, 1)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert ledger(df).collect() == filter_documents(df, web_policy()).collect() == []

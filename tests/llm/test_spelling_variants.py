"""Spelling variants against a plain comparison of all pairs. All words are made up."""

import random
from collections import Counter

import pytest

from llm import spelling_variants as sv


def neighbours(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words, least_length=7, least_count=2, dominance=10):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in counts if neighbours(v, w)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= dominance * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words(rng):
    stems = ["".join(rng.choice("abé") for _ in range(rng.randrange(6, 10))) for _ in range(60)] + ["unterschied", "aaaaaaaa", "aaaaaaa"]
    words = [None, "", "a", "kurz", *["common" * 3] * 400, *["commoncommoncommo"] * 30, *["commoncommncommo"] * 3]
    for stem in stems:
        words += [stem] * rng.choice([2, 3, 20, 200])
        for _ in range(8):
            at = rng.randrange(len(stem) + 1)
            words += [stem[:at] + rng.choice(["", "a", "z", "ÿ"]) + stem[at + rng.randrange(2) :]] * rng.choice([1, 2, 2, 25])
    return words


@pytest.mark.parametrize("bucket, least_length", [(4096, 7), (3, 7), (3, 1)])
def test_equals_all_pairs(spark, monkeypatch, bucket, least_length):
    monkeypatch.setattr(sv, "BUCKET", bucket)
    words = made_up_words(random.Random(bucket))
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    got = sv.spelling_variants(df, least_length=least_length).collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == expected(words, least_length)
    assert any(r.root != r.form for r in got if r.form)


def test_words_of_texts(spark):
    df = spark.createDataFrame([(1, "Ab-cÉ d1eĀf", "x"), (1, None, "y"), (None, " 12 ", "z"), (2, "", "z")], "doc_id long, text string, word string")
    assert [tuple(r) for r in sv.text_words(df).collect()] == [(1, w) for w in ("ab", "cÉ", "d", "e", "f")]


def test_empty_table(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string")).collect() == []

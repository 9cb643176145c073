"""Removal of repeated passages against a plain scan of all windows. All texts are made up."""

import random
import re

import pytest

from llm.substring_dedup import drop_repeated_bytes, drop_repeated_words
from llm.suffix_automaton import SuffixAutomaton


def expected(rows, width, split, within):
    seen, out = {}, {}
    for key, text in sorted(rows):
        items = split(text or "")
        gone = [False] * len(items)
        for i in range(len(items) - width + 1):
            first = seen.setdefault(tuple(items[i : i + width]), (key, i))
            if first[0] != key or within and first[1] != i:
                gone[i : i + width] = [True] * width
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key] = (len(items), sum(gone), spans, [x for x, g in zip(items, gone) if not g])
    return out


def corpus(rng):
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8)))
    passages = [" ".join(word() for _ in range(n)) for n in (5, 12, 20, 60)]
    texts = [None, "", " \n\t", "a", "aaaa " * 30, "é" * 70, passages[3], passages[3]]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randrange(30))), rng.choice(passages)]
        texts.append(rng.choice([" ", "\n"]).join(parts * rng.randrange(1, 3) + [word()]))
    texts += texts[10:20]
    return [(i * 3 - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("hot", [20_000, 3])
@pytest.mark.parametrize("operator, split, within, glue", [
    (drop_repeated_bytes, lambda t: list(t.encode()), True, bytes),
    (drop_repeated_words, lambda t: re.findall("[^\x20\x09-\x0d]+", t), False, lambda w: " ".join(w).encode())])
def test_equals_plain_scan(spark, hot, operator, split, within, glue):
    rows = corpus(random.Random(5))
    width = 30 if within else 9
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {r.doc_id: (r.n_items, r.n_removed, r.n_spans, bytes(r.kept)) for r in operator(df, width, hot=hot).collect()}
    assert got == {k: (*v[:3], glue(v[3])) for k, v in expected(rows, width, split, within).items()}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, id int")
    assert drop_repeated_bytes(df).collect() == drop_repeated_words(df).collect() == []


def test_matching_statistics():
    rng = random.Random(6)
    for _ in range(60):
        known = ["".join(rng.choice("ab") for _ in range(rng.randrange(12))) for _ in range(4)]
        automaton = SuffixAutomaton()
        for text in known:
            automaton.add(text)
        asked = "".join(rng.choice("abc") for _ in range(30))
        want = [max(n for n in range(end + 1) if any(asked[end - n : end] in text for text in known)) for end in range(1, 31)]
        assert automaton.match(asked) == want

"""Licence scan against a plain search of every rule at every word. All texts are made up."""

import random
import re

import pytest

from llm.license_scan import PHRASES, label_list, scan_licenses, signatures

TEXTS = [
    None, "", " \n.", "Nothing to see here, mit freundlichen Grüßen", "MIT License", "mit license mit-license; MIT\tLicense", "xmit license",
    "This work is licensed under the GNU General Public License, version 3.", "GNU Lesser General Public License version 2.1",
    "Licensed under CC BY-NC 4.0. Also CC BY", "Apache License, Version 2.0 and apache licenses", "SPDX-License-Identifier: GPL-2.0-or-later",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "cc by cc by", "gnu general public licenseé",
    "dedicated to the public domain dedication",
]


def plain(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    base = [(k, label) for k in range(len(words)) for phrase, label in PHRASES.items() if words[k : k + len(phrase.split())] == phrase.split()]
    found = []
    for k in range(len(words)):
        for rule in (r for rules in signatures().values() for r in rules):
            match = re.match(rule["pattern"].replace(r"\z", r"\Z"), " ".join(words[k : k + 32]))
            if match:
                found.append((k, -(k + len(match[0].split(" "))), rule["rank"], rule["label"]))
    kept = []
    for start, stop, rank, label in sorted(found):
        if not kept or start >= kept[-1][1]:
            kept.append((start, -stop, rank, label))
        elif -stop > kept[-1][1] and rank < kept[-1][2]:
            kept[-1] = (start, -stop, rank, label)
    return len(words), base, kept


def test_equals_plain_search(spark):
    rng = random.Random(2)
    words = " ".join(t for t in TEXTS if t).split()
    texts = TEXTS + [" ".join(rng.choice(words) for _ in range(rng.randrange(80))) for _ in range(60)]
    texts.append(" ".join(["the mit license or gpl v2"] * 2000))
    df = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r.doc_id or 0: (r.n_words, [tuple(x) for x in r.base], [tuple(x)[:4] for x in r.detections]) for r in scan_licenses(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == plain(text), text


@pytest.mark.parametrize("text, labels", [
    ("This work is licensed under the GNU General Public License, version 3.", "gpl-3.0"), ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
    ("Released under the MIT License.", "mit"), ("GNU Lesser General Public License version 2.1", "lgpl-2.1"), ("We met by chance", "")])
def test_labels(spark, text, labels):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [r[0] for r in scan_licenses(df).select(label_list("detections")).collect()] == [labels]


def test_there_are_hundreds_of_rules_and_all_begin_with_a_word():
    assert sum(map(len, signatures().values())) > 200
    assert all(re.fullmatch("[a-z0-9]+", word) for word in signatures())


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []

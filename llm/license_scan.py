"""Find licences named or quoted in texts, by ordered signatures.

A signature is tried only at places where its first word stands, so texts without any such word
are passed over, and the others are looked at in a few places. Where signatures overlap, one that
lies inside another is dropped ("gnu lesser general public license version 3" is no "lgpl"), and
of two that only share some words the earlier rule wins. All of it is one projection of each row:
nothing is shuffled, however the licences are spread.
"""

from __future__ import annotations

import json
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.license_rules import RULES

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but letters and digits parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words that a signature may span.
SPAN = 32
#: Phrases that always count, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
RULE = "struct<rank:int,label:string,surety:double,pattern:string>"
PLACE = "struct<start:int,stop:int,rank:int,label:string,surety:double>"


@lru_cache(maxsize=1)
def signatures() -> dict[str, list[dict]]:
    """The rules by their first word."""
    found: dict[str, list[dict]] = {}
    surety, rank = 0.0, 0
    for line in RULES.strip().splitlines():
        if line.startswith("= "):
            surety = float(line.split()[1])
        elif line:
            label, pattern = line.split(": ", 1)
            rule = {"rank": rank, "label": label, "surety": surety, "pattern": rf"\A(?:{pattern})(?= |\z)"}
            found.setdefault(pattern.split(" ", 1)[0], []).append(rule)
            rank += 1
    return found


def _resolved(places: Column) -> Column:
    """The places that stay, from left to right, where signatures overlap."""
    empty = F.struct(F.array().cast(f"array<{PLACE}>").alias("kept"), F.lit(None).cast(PLACE).alias("last"))

    def add(state: Column, place: Column) -> Column:
        kept, last = state["kept"], state["last"]
        apart = last.isNull() | (place["start"] >= last["stop"])
        wins = apart | ((place["stop"] > last["stop"]) & (place["rank"] < last["rank"]))
        return F.struct(F.when(apart & last.isNotNull(), F.concat(kept, F.array(last))).otherwise(kept).alias("kept"),
                        F.when(wins, place).otherwise(last).alias("last"))

    def first(a: Column, b: Column) -> Column:
        order = [a["start"] - b["start"], b["stop"] - a["stop"], a["rank"] - b["rank"]]
        return F.coalesce(*[F.when(o != 0, o) for o in order], F.lit(0))

    return F.aggregate(F.array_sort(places, first), empty, add,
                       lambda state: F.filter(F.concat(state["kept"], F.array(state["last"])), lambda p: p.isNotNull()))


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id", phrases: dict[str, str] | None = None) -> DataFrame:
    """(key, n_words, base, detections), one row for each row of ``docs``.

    ``base`` has every place (start, label) where the words of a phrase stand one after the other.
    ``detections`` has the signatures that stay (start, stop, rank, label, surety). Places count words
    from 0; ``stop`` is the word after the last. A null text is empty and has no places. Keys may be null
    or repeated, and other columns are left out.
    """
    phrases = PHRASES if phrases is None else phrases
    rules = signatures()
    first_words = sorted({*rules, *(phrase.split(" ")[0] for phrase in phrases)})
    plain = F.trim(F.regexp_replace(F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), CAPITALS, SMALL), SEPARATORS, " "))
    words = F.when(plain != "", F.split(plain, " ")).otherwise(F.array().cast("array<string>"))
    rows = docs.select(F.col(key).alias("key"), words.alias("words"))

    some = F.arrays_overlap("words", F.array(*map(F.lit, first_words)))
    starts = F.filter(F.transform("words", lambda word, at: F.when(word.isin(first_words), at)), lambda at: at.isNotNull())
    passages = F.transform(F.when(some, starts).otherwise(F.array().cast("array<int>")), lambda at: F.struct(
        at.alias("start"), F.get("words", at).alias("word"), F.array_join(F.slice("words", at + 1, SPAN), " ").alias("passage")))
    rows = rows.select("key", F.size("words").cast("long").alias("n_words"), passages.alias("passages"))

    by_word = F.from_json(F.lit(json.dumps(rules)), f"map<string,array<{RULE}>>")
    longest = max((len(phrase.split(" ")) for phrase in phrases), default=0)
    if longest > SPAN:
        raise ValueError(f"phrases may have {SPAN} words at most")

    def named(found: Column) -> Column:
        labels = [F.when(F.concat(found["passage"], F.lit(" ")).startswith(f"{phrase} "), F.lit(label)) for phrase, label in phrases.items()]
        return F.transform(F.filter(F.array(*labels), lambda label: label.isNotNull()),
                           lambda label: F.struct(found["start"].alias("start"), label.alias("label")))

    def detected(found: Column) -> Column:
        def place(rule: Column) -> Column:
            match = F.call_function("regexp_extract", found["passage"], rule["pattern"], F.lit(0))
            length = F.when(match != "", F.size(F.split(match, " ")))
            return F.struct(found["start"].alias("start"), (found["start"] + length).alias("stop"), rule["rank"].alias("rank"),
                            rule["label"].alias("label"), rule["surety"].alias("surety")).cast(PLACE)

        tried = F.coalesce(F.try_element_at(by_word, found["word"]), F.array().cast(f"array<{RULE}>"))
        return F.filter(F.transform(tried, place), lambda p: p["stop"].isNotNull())

    base = F.flatten(F.transform("passages", named)) if phrases else F.array().cast("array<struct<start:int,label:string>>")
    return rows.select(F.col("key").alias(key), "n_words", base.alias("base"),
                       _resolved(F.flatten(F.transform("passages", detected))).alias("detections"))


def label_list(places: Column) -> Column:
    """The distinct labels in order, joined by commas; empty if there are none."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

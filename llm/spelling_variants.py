"""Group spelling variants of words: each word's more common neighbour at one letter's distance.

Words that differ by one inserted, deleted or replaced letter agree before and after it. So two
of them always share the first or the last half of the shorter one, and meet in the bucket of
that half. A bucket with too many words is halved again inside the stretch that may still differ,
which ends, at the latest, when only one letter may.

Inside a bucket, words stand in a trie of frequency vectors: letters are dealt into groups, and
level k branches by the number of letters of group k. One changed letter adds at most one to one
count and takes at most one from another, so a depth-first search that may spend one surplus and
one deficit reaches all near words. Those at the leaves are compared letter by letter. Each pair
is counted in one bucket only, and a bucket returns one row for each word, not its pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter, ne

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsriver.session import checkpoint_root, ship_package

#: Latin letters in words: those of ASCII, and U+00C0 to U+00FF.
WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters by frequency are dealt to the groups in turn, so that each group has one of the most frequent.
FREQUENT = "etaoinshrdlucmfwypvbgkjqxz"
GROUPS = 8
#: Words from which on a bucket is halved.
BUCKET = 4096
OUTPUT_ROWS = 10_000


def text_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, one for each word of the text: ``text`` gives way to ``word``, with A-Z in lower case.

    A null text, or one without letters, has no words.
    """
    kept = [F.col(c) for c in docs.columns if c not in (text, "word")]
    words = F.explode(F.regexp_extract_all(F.col(text).cast("string"), F.lit(WORD), F.lit(0))).alias("word")
    return docs.select(*kept, words).withColumn("word", F.translate("word", CAPITALS, SMALL))


def letter_counts(word: str) -> list[int]:
    counts = [0] * GROUPS
    for letter in word:
        place = FREQUENT.find(letter)
        counts[(place if place >= 0 else ord(letter)) % GROUPS] += 1
    return counts


def _trie(words: list[tuple[str, int]]) -> dict:
    root: dict = {}
    for word in words:
        node, counts = root, letter_counts(word[0])
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[-1], []).append(word)
    return root


def _leaves(asked: dict, known: dict, level: int, surplus: int, deficit: int) -> Iterator[tuple[list, list]]:
    """Pairs of leaves, of both tries, that the budget allows; words with equal counts search together."""
    for count, child in asked.items():
        for step in (0, 1, -1):
            plus, minus = surplus - (step > 0), deficit - (step < 0)
            other = known.get(count + step) if plus >= 0 and minus >= 0 else None
            if other is None:
                continue
            if level == GROUPS:
                yield child, other
            else:
                yield from _leaves(child, other, level + 1, plus, minus)


def one_letter_apart(a: str, b: str) -> int:
    """Length of the common beginning if the words differ by one letter, else -1; ``b`` may be longer."""
    if a[-1:] != b[-1:]:
        short = len(a) - (len(a) == len(b))
        return short if a[:short] == b[:-1] else -1
    if len(a) == len(b):
        return next(k for k, differs in enumerate(map(ne, a, b)) if differs) if sum(map(ne, a, b)) == 1 else -1
    same = next((k for k, differs in enumerate(map(ne, a, b)) if differs), len(a))
    return same if a[same:] == b[same + 1 :] else -1


def near_words(words: list[tuple[str, int]], length: int, cap: int) -> dict[str, tuple[int, int, str]]:
    """(near words, -n of the most common, its name) for words that have any.

    Compares words of ``length`` letters with each other and with those of one more, and takes
    pairs whose common beginning is shorter than ``cap``.
    """
    found: dict[str, list[tuple[int, str]]] = defaultdict(list)
    asked = [w for w in words if len(w[0]) == length]
    if asked and len(words) > 1:
        for left, right in _leaves(_trie(asked), _trie(words), 1, 1, 1):
            for a, n in left:
                for b, m in right:
                    if -1 < one_letter_apart(a, b) < cap:
                        found[a].append((-m, b))
                        if len(b) > length:
                            found[b].append((-n, a))
    return {word: (len(near), *min(near)) for word, near in found.items()}


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every bucket; buckets are whole and stand one after the other."""
    out: list[tuple] = []

    def packed() -> pa.RecordBatch:
        columns = zip(*out) if out else ([], [], [], [])
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "n_near", "less", "form"])

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (_, length, cap), bucket in groupby(rows, itemgetter(0, 1, 2)):
        out += ((word, *near) for word, near in near_words([(r[3], r[4]) for r in bucket], length, cap).items())
        if len(out) >= OUTPUT_ROWS:
            yield packed()
            out = []
    yield packed()


def _halved(rows: DataFrame) -> DataFrame:
    """Each word in the two halves of the stretch in which it may differ from others of its bucket."""
    half = F.floor((F.col("length") - F.col("head") - F.col("tail")) / 2).cast("int")
    first = F.struct((F.col("head") + half).alias("head"), "tail", "cap")
    last = F.struct("head", (F.col("tail") + half).alias("tail"), (F.col("head") + half).alias("cap"))
    rows = rows.select("word", "n", "length", F.explode(F.array(first, last)).alias("part")).select("word", "n", "length", "part.*")
    # The numbers are part of the name: equal letters on other sides are another bucket.
    name = F.concat_ws(" ", "length", "head", "cap", F.expr("left(word, head)"), F.expr("right(word, tail)"))
    return rows.withColumn("bucket", name)


def _buckets(counts: DataFrame, least_length: int) -> DataFrame:
    """Words in buckets (bucket, length, cap, word, n) of at most ``BUCKET``, or with one open letter."""
    size = F.char_length("word")
    lengths = F.when(size > least_length, F.array(size - 1, size)).otherwise(F.array(size))
    whole = counts.select("word", "n", F.explode(lengths).alias("length")).withColumns(
        {"head": F.lit(0), "tail": F.lit(0), "cap": F.col("length") + 1})
    rows = _halved(whole).checkpoint()
    settled = []
    while True:
        large = (rows.filter("length - head - tail > 1").groupBy("bucket").agg(F.count("*").alias("words"))
                 .filter(F.col("words") > BUCKET).select("bucket").checkpoint())
        if large.isEmpty():
            settled.append(rows)
            break
        settled.append(rows.join(large, "bucket", "left_anti"))
        rows = _halved(rows.join(large, "bucket", "left_semi")).checkpoint()
    columns = ["bucket", "length", "cap", "word", "n"]
    out = settled[0].select(columns)
    for more in settled[1:]:
        out = out.unionByName(more.select(columns))
    return out


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of forms end. Every step is to a more common word, so the way is short."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = longer.select("word", "root")
        if longer.filter("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, word: str = "word", least_length: int = 7, least_count: int = 2, dominance: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n), one row for each distinct word.

    ``words`` has one row for each occurrence; null, words of fewer than ``least_length`` letters
    and those with fewer than ``least_count`` occurrences (``n``) are left out. ``n_near`` counts the words one letter apart.
    The most common of them, the first in code-point order if several are, is the word's ``form``
    if it occurs at least ``dominance`` times as often; else form and ``form_n`` are null. ``root``
    is where following forms leads, the word itself without one. An empty table gives no rows.
    """
    spark = words.sparkSession
    ship_package(spark, "llm")
    checkpoint_root(spark)
    counts = (words.select(F.col(word).alias("word")).filter(F.char_length("word") >= max(least_length, 1))
              .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count).checkpoint())
    found = (_buckets(counts, least_length).repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_search, "word string, n_near long, less long, form string"))
    best = F.min(F.struct("less", "form"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    near = counts.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                    (-F.col("best.less")).alias("form_n"), F.col("best.form").alias("form")).checkpoint()
    variant = F.col("form_n") >= dominance * F.col("n")
    roots = _roots(near.filter(variant))
    return near.join(roots, "word", "left").select(
        "word", F.when(variant, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.when(variant, F.col("form_n")).alias("form_n"))

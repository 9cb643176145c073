"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

1. Every text becomes a set of hashed n-grams. Texts with equal sets are one from here on.
2. Min-hash bands find sets that may be similar, and candidates form families. Two sets at
   the threshold share two bands in all but one of 10**8 cases. Each set meets the first of
   its band; where that leaves a band with several families, as common passages do, these
   meet each other too. So families, each a small part of the corpus, hold all links.
3. A family is laid out as a token-group matrix: groups of a few hundred sets, each with the
   union of its members' tokens. Sets that link to their family's most central member are
   settled. Every other set is a query to each group of its family: its overlap with the
   union bounds its overlap with any member, and only groups where the bound suffices are
   opened and compared exactly.
4. Links join into components. No step lists all pairs of a family.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.buffers import BASE, Hasher, Texts, lower_ascii, mix, text_slices, word_bounds
from newsriver.operators.graph import connected_components
from newsriver.session import checkpoint_root, ship_package

#: Min-hashes in a band, and how often two sets at the threshold may share fewer than two bands, or look too different.
ROWS, MISSED = 4, 1e-8
#: Sets outside a band's largest family from which on only those that share a second band meet, and members they meet at once.
CROWD = 1024
GROUP_MEMBERS, GROUP_QUERIES = 256, 1024


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as ascending 64-bit hashes, and where each text's set begins.

    Words are runs without white space, in lower-case ASCII. A text of fewer than ``width``
    words has all of them as its one n-gram.
    """
    begin, end, first = word_bounds(texts)
    words = Hasher(lower_ascii(texts.data))(begin, end)
    held = np.diff(first)
    span = np.minimum(held, width)
    count = np.where(held > 0, held - span + 1, 0)
    owner = np.repeat(np.arange(len(held)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[:-1][owner]
    grams = Hasher(words)(at, at + span[owner])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(held) + 1))


def band_count(percent: int) -> int:
    same = min((percent / 100) ** ROWS, 1 - MISSED)
    return next(n for n in count(2) if (1 - same) ** n + n * same * (1 - same) ** (n - 1) <= MISSED)


def least_equal(percent: int, hashes: int) -> int:
    """Equal min-hashes, of so many, that two sets at the threshold have in all but ``MISSED`` cases."""
    same = min(percent / 100, 1 - MISSED)
    ways = (math.lgamma(hashes + 1) - math.lgamma(k + 1) - math.lgamma(hashes - k + 1) for k in range(hashes + 1))
    chances = accumulate(math.exp(w + k * math.log(same) + (hashes - k) * math.log1p(-same)) for k, w in enumerate(ways))
    return next((k for k, below in enumerate(chances) if below > MISSED), hashes)


def min_hashes(grams: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """One row of ``count`` minima for every set that isn't empty."""
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((len(starts), len(seeds)), np.uint32)
    for k, seed in enumerate(seeds):
        if len(starts):
            out[:, k] = np.minimum.reduceat((grams * seed) >> np.uint64(32), starts)
    return out


def _profiles(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """Per document: size of its set, a digest of it, and its min-hashes."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                grams, first = shingle_sets(part, width)
                sizes = np.diff(first)
                digests = np.zeros((len(part), 2), np.int64)
                full = sizes > 0
                digests[full, 0] = Hasher(grams)(first[:-1][full], first[1:][full]).view(np.int64)
                digests[full, 1] = np.bitwise_xor.reduceat(mix(grams), first[:-1][full]).view(np.int64) if full.any() else 0
                marks = iter(min_hashes(grams, first, bands * ROWS))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, len(part)), pa.array(sizes, pa.int64()),
                     pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                     pa.array([next(marks).tobytes() if x else None for x in full], pa.binary())],
                    ["id", "n_shingles", "digest", "digest_2", "marks"])

    return docs.mapInArrow(profile, "id long, n_shingles long, digest long, digest_2 long, marks binary")


def _band_keys(marks: Column, bands: int) -> Column:
    """A number for each band of a set's min-hashes."""
    return F.array(*[F.xxhash64(F.lit(k), F.substring(marks, 4 * ROWS * k + 1, 4 * ROWS)) for k in range(bands)])


def _equal(a: bytes, b: bytes) -> int:
    return int((np.frombuffer(a, np.uint32) == np.frombuffer(b, np.uint32)).sum())


def _mixed(keys: DataFrame, family: DataFrame) -> DataFrame:
    """The rows of (id, band) whose band holds several families, with its largest one and how many sets are outside it."""
    rows = keys.join(family, "id", "left").select("id", "band", F.coalesce("component", "id").alias("family"))
    parts = rows.groupBy("band", "family").agg(F.count("*").alias("n"))
    bands = parts.groupBy("band").agg(F.max_by("family", F.struct("n", "family")).alias("largest"), F.sum("n").alias("members"),
                                      (F.sum("n") - F.max("n")).alias("outside")).filter("outside > 0")
    return rows.join(bands, "band")


def _meetings(rows: DataFrame, marks: DataFrame, least: int) -> DataFrame:
    """Links between families of one band: each set outside the largest family meets all members, a chunk at a time."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = held = families = None
        for batch in batches:
            band, chunk, role, family = (batch.column(n).to_numpy() for n in ("band", "chunk", "role", "family"))
            brief = np.frombuffer(b"".join(batch.column("brief").to_pylist()), np.uint8).reshape(len(band), -1)
            new = np.flatnonzero((np.diff(band) != 0) | (np.diff(chunk) != 0) | (np.diff(role) != 0)) + 1
            found = [np.zeros((0, 2), np.int64)]
            for a, b in zip([0, *new.tolist()], [*new.tolist(), len(band)]):
                if cell != (band[a], chunk[a]):
                    cell, held, families = (band[a], chunk[a]), brief[:0], family[:0]
                if role[a] < 2:
                    held, families = np.concatenate([held, brief[a:b]]), np.concatenate([families, family[a:b]])
                for q in range(a, b) if role[a] else ():
                    others = np.unique(families[(held == brief[q]).sum(1) >= least])
                    found.append(np.stack([np.full(len(others), family[q]), others], 1))
            links = np.concatenate(found)
            links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["src", "dst"])

    chunks = F.ceil(F.col("members") / CROWD).cast("int")
    own = F.pmod(F.xxhash64("id"), chunks).cast("int")
    outside = F.col("family") != F.col("largest")
    members = rows.select("id", "band", "family", own.alias("chunk"), outside.cast("int").alias("role"))
    guests = (rows.filter(outside & (chunks > 1)).select("id", "band", "family", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"))
              .filter("chunk != own").drop("own").withColumn("role", F.lit(2)))
    shorten = F.udf(lambda m: np.frombuffer(m, np.uint8)[::4].tobytes(), "binary", useArrow=True)  # a byte of each min-hash
    return (members.unionByName(guests).join(marks.select("id", shorten("marks").alias("brief")), "id")
            .repartition("band", "chunk").sortWithinPartitions("band", "chunk", "role").mapInArrow(meet, "src long, dst long"))


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """(id, family, central) for the sets that may have a partner; ``central`` is the member with most candidates."""
    bands = band_count(percent)
    least = least_equal(percent, bands * ROWS)
    keys = sets.select("id", F.explode(_band_keys(F.col("marks"), bands)).alias("band"))
    shared = keys.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("n")).filter("n > 1")
    near = keys.join(shared, "band").groupBy("id", "head").agg(F.sum("n").alias("weight")).checkpoint()
    marks = sets.select("id", "marks")
    equal = F.udf(_equal, "int", useArrow=True)
    pairs = (near.filter("id != head").join(marks, "id")
             .join(marks.select(F.col("id").alias("head"), F.col("marks").alias("head_marks")), "head")
             .filter(equal("marks", "head_marks") >= least).select(F.col("id").alias("src"), F.col("head").alias("dst")).checkpoint())
    met = connected_components(pairs).withColumnRenamed("node", "id")
    mixed = _mixed(keys, met).filter("members > 2").checkpoint()  # two have met already
    crowded = mixed.filter(F.col("outside") > CROWD).groupBy("id").agg(F.collect_list("band").alias("bands"))
    twice = (crowded.select("id", "bands", F.explode("bands").alias("a")).select("id", "a", F.explode("bands").alias("b"))
             .filter("a < b").select("id", F.xxhash64("a", "b").alias("band")))
    rows = mixed.filter(F.col("outside") <= CROWD).unionByName(_mixed(twice, met))
    family = connected_components(pairs.unionByName(_meetings(rows, marks, least)))
    weight = near.groupBy("id").agg(F.sum("weight").alias("weight"))
    family = family.select(F.col("node").alias("id"), F.col("component").alias("family")).join(weight, "id")
    central = family.groupBy("family").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("central"),
                                           F.count("*").alias("members"))
    return family.select("id", "family").join(central, "family")


def _with_sets(docs: DataFrame, width: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                grams, first = shingle_sets(part, width)
                kept = batch.slice(part.first, len(part)).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array([grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    [*kept.schema.names, "grams"])

    return docs.mapInArrow(build, "id long, family long, central long, members long, grams binary")


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two ascending sets reach the similarity, in whole numbers."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def group_links(members: list[np.ndarray], queries: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """(query, member) for every pair that links, opened only where the group's union allows it."""
    tokens = np.concatenate(members)
    owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    union, first = np.unique(tokens, return_index=True)
    first = np.append(first, len(tokens))
    sizes = np.array([len(m) for m in members])
    for q, grams in enumerate(queries):
        at = np.minimum(np.searchsorted(union, grams), len(union) - 1)
        at = at[union[at] == grams]
        if 100 * len(at) < percent * len(grams):
            continue
        count = first[at + 1] - first[at]
        held = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[at], count)
        both = np.bincount(owner[held], minlength=len(members))
        for m in np.flatnonzero(100 * both >= percent * (sizes + len(grams) - both)).tolist():
            yield q, m


def _forest(pairs: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Pairs that join parts not joined yet: at most one fewer than there are documents."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if (x := root(a)) != (y := root(b)):
            parent[x] = y
            yield a, b


def _family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links enough to connect what links connect, as (src, dst)."""

    def open_group(cell: pd.DataFrame) -> pd.DataFrame:
        found, left, right = [], cell[~cell["query"]], cell[cell["query"]]
        if len(left) and len(right):
            ids, asked = left["id"].tolist(), right["id"].tolist()
            links = group_links([np.frombuffer(x, np.uint64) for x in left["grams"]],
                                [np.frombuffer(x, np.uint64) for x in right["grams"]], percent)
            settled = [("centre", m) for m, c in zip(ids, left["settled"]) if c]  # these are connected already
            found = list(_forest(chain(settled, ((asked[q], ids[m]) for q, m in links if asked[q] != ids[m]))))[len(settled):]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    test = F.udf(lambda a, b: linked(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent), "boolean", useArrow=True)
    centre = members.filter("id = central").select("family", F.col("grams").alias("centre"))
    members = members.join(centre, "family").withColumn("settled", test("grams", "centre")).drop("centre").checkpoint()
    groups = F.ceil(F.col("members") / GROUP_MEMBERS).cast("int")
    blocks = F.ceil(F.col("loose") / GROUP_QUERIES).cast("int")
    open_families = members.filter("not settled").groupBy("family").agg(F.count("*").alias("loose"))
    rows = members.join(open_families, "family").withColumn("spread", F.abs(F.xxhash64("id")))
    matrix = rows.select("family", (F.col("spread") % groups).cast("int").alias("group"),
                         F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "id", "settled", "grams", F.lit(False).alias("query"))
    queries = rows.filter("not settled").select(
        "family", F.explode(F.sequence(F.lit(0), groups - 1)).alias("group"),
        (F.col("spread") % blocks).cast("int").alias("block"), "id", "settled", "grams", F.lit(True).alias("query"))
    opened = matrix.unionByName(queries).groupBy("family", "group", "block").applyInPandas(open_group, "src long, dst long")
    return members.filter("settled and id != central").select(F.col("id").alias("src"), F.col("central").alias("dst")).unionByName(opened)


def similar_documents(docs: DataFrame, percent: int = 85, width: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Class of every document: (doc_id, n_shingles, component_id).

    Two documents link when their sets of ``width``-word n-grams have a Jaccard similarity of
    at least ``percent`` / 100, and ``component_id`` is the smallest id that links reach. Texts
    that are null or without words have no n-grams and stay alone. Keys are distinct integers;
    rows without one are left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark, "llm")
    checkpoint_root(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).filter("id is not null")
    profiles = _profiles(rows, width, band_count(percent)).checkpoint()
    digest = ["n_shingles", "digest", "digest_2"]
    sets = profiles.filter("n_shingles > 0").groupBy(*digest).agg(F.min("id").alias("id"), F.first("marks").alias("marks")).checkpoint()
    families = _families(sets, percent).checkpoint()
    members = _with_sets(rows.join(families, "id").select("id", "family", "central", "members", "text"), width)
    component = connected_components(_family_links(members, percent))
    classes = (sets.select(*digest, F.col("id").alias("node")).join(component, "node", "left")
               .select(*digest, F.coalesce("component", "node").alias("component_id")))
    return (profiles.select("id", *digest).join(classes, digest, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))

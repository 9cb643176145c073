"""Benchmark decontamination: find test items inside training documents.

A test item is short and a document may be long, so their Jaccard similarity says little;
what counts is containment, the share of the item's five-word shingles that a document has.
Items are partitioned by size. Each partition fixes how many of an item's smallest min-hashes
are kept: enough that a document with the wanted share of the shingles must hold one of them.
Documents look up their shingles among these few, and each find is verified by the exact
containment of all the item's shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.buffers import Texts, text_slices
from llm.jaccard_join import shingle_sets
from newsriver.session import ship_package

#: Bytes of benchmark text that are sent to the executors at once; a larger benchmark takes several blocks.
BLOCK_BYTES = 16 << 20
MATCH = "array<struct<item_id: long, n_item: int, n_shared: int>>"
MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("n_item", pa.int32()), ("n_shared", pa.int32())]))
PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


def plain_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle sets of the words alone: ASCII punctuation counts as white space."""
    return shingle_sets(Texts(texts.first, np.where(PUNCTUATION[texts.data], np.uint8(32), texts.data), texts.starts), width)


@dataclass
class Sketches:
    """Items by the min-hashes that stand for them."""

    ids: list[int | None]
    sets: list[np.ndarray]
    hashes: np.ndarray
    items: np.ndarray
    percent: int

    @classmethod
    def of(cls, ids: list[int | None], texts: pa.Array, width: int, percent: int) -> Sketches:
        sets = [grams[a:b] for part in text_slices(texts) for grams, first in [plain_sets(part, width)] for a, b in zip(first[:-1], first[1:])]
        partitions = defaultdict(list)
        for item, grams in enumerate(sets):
            if len(grams):
                partitions[len(grams).bit_length()].append(item)
        hashes, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for own in partitions.values():
            most = max(len(sets[item]) for item in own)
            kept = most - -(-most * percent // 100) + 1  # a document may lack all but one of so many
            for item in own:
                hashes.append(sets[item][:kept])
                items.append(np.full(len(hashes[-1]), item))
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        return cls(ids, sets, joined[order], np.concatenate(items)[order], percent)

    def matches(self, grams: np.ndarray, hits: np.ndarray) -> list[dict[str, int | None]]:
        """Items contained in a document, given its set and the members of it that stand for items."""
        low, high = np.searchsorted(self.hashes, hits), np.searchsorted(self.hashes, hits, "right")
        found = []
        for item in sorted({int(i) for a, b in zip(low, high) for i in self.items[a:b]}):
            own = self.sets[item]
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            shared = int((grams[at] == own).sum())
            if 100 * shared >= self.percent * len(own):
                found.append({"item_id": self.ids[item], "n_item": len(own), "n_shared": shared})
        return found


def _searcher(sketches: Broadcast[Sketches], width: int) -> Callable[[pa.Array], pa.Array]:
    def search(column: pa.Array) -> pa.Array:
        known, out = sketches.value, []
        for part in text_slices(column):
            grams, first = plain_sets(part, width)
            at = np.minimum(np.searchsorted(known.hashes, grams), max(len(known.hashes) - 1, 0))
            hit = np.flatnonzero(known.hashes[at] == grams) if len(known.hashes) else np.zeros(0, np.int64)
            bounds = np.searchsorted(hit, first)
            out += [known.matches(grams[first[i] : first[i + 1]], grams[hit[bounds[i] : bounds[i + 1]]])
                    if bounds[i + 1] > bounds[i] else [] for i in range(len(part))]
        return pa.array(out, MATCH_TYPE)

    return search


def contained_items(text: Column, benchmark: DataFrame, width: int = 5, percent: int = 80, key: str = "item_id",
                    item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> Column:
    """The items that a text contains, as an array of (item_id, n_item, n_shared); empty if none.

    A text or item that is null or without words matches nothing. An item of fewer than
    ``width`` words is one shingle, which only a text of just these words has. Repeated
    items are each reported; an item without an id counts, with a null id.
    """
    spark = benchmark.sparkSession
    ship_package(spark, "llm")
    items = benchmark.select(F.col(key).cast("long").alias("id"), F.col(item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        sketches = spark.sparkContext.broadcast(
            Sketches.of(own["id"].to_pylist(), own["text"].combine_chunks(), width, percent))
        found.append(F.arrow_udf(_searcher(sketches, width), MATCH)(text.cast("string")))
    return found[0] if blocks == 1 else F.concat(*found)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """(doc_id, item_id, n_item, n_shared): one row for each item that a document contains."""
    found = docs.select(F.col(key).alias("doc_id"), contained_items(F.col(text), benchmark, **options).alias("found"))
    return found.select("doc_id", F.explode("found").alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows, all columns as they were, that contain no item."""
    return docs.filter(F.size(contained_items(F.col(text), benchmark, **options)) == 0)

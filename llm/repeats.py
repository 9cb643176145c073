"""Find every window of a fixed number of items that occurred before, in a corpus of any size.

Items are bytes or words. Listing all windows would multiply the corpus, so they are handled
in runs: each window belongs to its anchor, the short stretch inside it with the smallest
hash, and neighbouring windows mostly share theirs. Equal windows have equal anchors. So

1. anchors are counted, and windows whose anchor occurs once are done with: most of a corpus;
2. the other runs meet by anchor, in order of position, and their windows are compared;
3. an anchor that occurs more often than ``Windows.hot`` is split: its windows meet by their own hash instead.
   A window repeated within a slice of texts is settled there, so that of a passage which a third of all texts
   share, each slice sends only its first text's to the meeting. There, the first window decides on the others.

Bytes and words count as equal by 64-bit hashes. No step holds more runs of one anchor than
``Windows.hot``, and none needs the corpus, or a list of its documents, in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.buffers import Hasher, Texts, mix, text_slices, windows_within, word_bounds
from llm.suffix_automaton import SuffixAutomaton
from newsriver.session import ship_package


def byte_items(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.starts


def word_items(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    begin, end, first = word_bounds(texts)
    return Hasher(texts.data)(begin, end), first


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, from running minima of blocks of that size."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


@dataclass
class Runs:
    """The runs of a slice of texts: first window, number of windows, text and anchor of each.

    ``times`` counts the anchor once more whenever it enters a window that has it already, as in
    "lalalala", where one run holds equal windows.
    """

    texts: Texts
    items: np.ndarray
    first: np.ndarray
    sums: Hasher
    at: np.ndarray
    size: np.ndarray
    owner: np.ndarray
    anchor: np.ndarray
    times: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Windows of ``width`` items, with anchors of ``gram`` items.

    ``compare`` finds the repeated ones among runs that may share some, and decides what counts:
    ``by_hash`` any earlier window, ``by_automaton`` one of a text with a smaller id.
    """

    items: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    width: int
    gram: int
    compare: Callable[[np.ndarray, np.ndarray, pa.Table, int], tuple[np.ndarray, np.ndarray]]
    hot: int

    def runs(self, column: pa.Array) -> Iterator[Runs]:
        for texts in text_slices(column):
            items, first = self.items(texts)
            at, owner = windows_within(first, self.width)
            if len(at):
                sums, grams = Hasher(items), np.arange(len(items) - self.gram + 1)
                grams = sums(grams, grams + self.gram)
                anchors = sliding_min(grams, self.width - self.gram + 1)[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
                begin = np.flatnonzero(new)
                again = ~new & (grams[at + self.width - self.gram] == anchors)
                yield Runs(texts, items, first, sums, at[begin], np.diff(np.append(begin, len(at))), owner[begin], anchors[begin],
                           1 + np.add.reduceat(again, begin, dtype=np.int64))

    def pack(self, runs: Runs, at: np.ndarray, size: np.ndarray) -> pa.Array:
        """The items that each run's windows span."""
        flat, _, lengths = _ranges(at, size + self.width - 1)
        data = runs.items[flat]
        offsets = np.concatenate([[0], np.cumsum(lengths)]) * data.itemsize
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())

    def unpack(self, packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The items of all runs in a row, and where each run begins."""
        kind = np.dtype(np.uint8 if self.items is byte_items else np.uint64)
        for texts in text_slices(packed, 1 << 40):
            return np.frombuffer(texts.data.tobytes(), kind), texts.starts // kind.itemsize
        return np.zeros(0, kind), np.zeros(1, np.int64)


def _ranges(begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers of the ranges in a row, the range of each, and the sizes."""
    owner = np.repeat(np.arange(len(begin)), size)
    return np.arange(len(owner)) - (np.cumsum(size) - size)[owner] + begin[owner], owner, size


def _gathered(hashes: np.ndarray, at: np.ndarray, run: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows that are compared by their hash alone, as (hash, first, last, run).

    Equal windows of one run that touch, as in "lalalala", share a row: they cover one span. The
    first of them keeps a row of its own, as only it can be the first of the corpus.
    """
    order = np.lexsort((at, hashes, run))
    hashes, at, run = hashes[order], at[order], run[order]
    new = np.ones(len(at), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (run[1:] != run[:-1]) | (at[1:] - at[:-1] > width)
    begin = np.flatnonzero(new | np.concatenate([[False], new[:-1]])[: len(new)])
    return hashes[begin], at[begin], at[np.append(begin[1:], len(at))[: len(begin)] - 1], run[begin]


def _known(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows a text with a smaller id has, too, as far as these rows tell."""
    order = np.lexsort((ids, hashes))
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    known = np.zeros(len(ids), bool)
    known[order] = ids[order] > ids[order[new]][np.cumsum(new) - 1]
    return known


def _chosen(runs: Runs, lists: pa.Array) -> np.ndarray:
    """Which runs have an anchor that their text's list names."""
    lists = lists.slice(runs.texts.first, len(runs.texts))
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return np.isin(runs.anchor ^ mix(runs.owner), lists.flatten().to_numpy().view(np.uint64) ^ mix(owner))


def by_hash(items: np.ndarray, first: np.ndarray, found: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Repeated windows as (run, place in the run): all but the first of those with equal hashes."""
    at, run = windows_within(first, width)
    single = np.flatnonzero(found["windows"].is_null().to_numpy())
    hashes = np.concatenate([Hasher(items)(at, at + width), found["key"].to_numpy()[single].view(np.uint64)])
    run, place = np.concatenate([run, single]), np.concatenate([at - first[run], np.zeros(len(single), np.int64)])
    _, earliest, group = np.unique(hashes, return_index=True, return_inverse=True)
    again = earliest[group] != np.arange(len(hashes))
    return run[again], place[again]


def by_automaton(items: np.ndarray, first: np.ndarray, found: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Repeated windows as (run, place in the run), by the matching statistics of each text's runs.

    The runs of one key are a shard of reference passages. In ascending order of their texts they
    stream through the shard's suffix automaton, and then join it if they bring anything new.
    """
    keys, ids, single = found["key"].to_numpy(), found["id"].to_numpy(), found["windows"].is_null().to_numpy()
    words, bounds = items.tolist(), first.tolist()
    runs, places = [], []
    new_key = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)).tolist()
    for begin, end in zip(new_key, [*new_key[1:], len(keys)]):
        if single[begin]:  # a window of a very frequent anchor: its key says all
            later = begin + np.flatnonzero(ids[begin:end] != ids[begin])
            runs += later.tolist()
            places += [0] * len(later)
            continue
        known, waiting = SuffixAutomaton(), []
        for run in range(begin, end):
            if run > begin and ids[run] != ids[run - 1]:
                for passage in waiting:
                    known.add(passage)
                waiting = []
            passage = words[bounds[run] : bounds[run + 1]]
            repeated = [n for n, size in enumerate(known.match(passage)[width - 1 :]) if size >= width]
            runs += [run] * len(repeated)
            places += repeated
            if len(repeated) <= len(passage) - width:
                waiting.append(passage)
    return np.array(runs, np.int64), np.array(places, np.int64)


def _spans(found: pa.Table, windows: Windows) -> pa.RecordBatch:
    """Spans covered by repeated windows, from runs that hold all of their keys and ascend by position."""
    ids, starts = found["id"].to_numpy(), found["start"].to_numpy()
    spans = [np.zeros(0, np.int64)] * 3
    if len(ids):
        run, place = windows.compare(*windows.unpack(found["windows"]), found, windows.width)
        at = starts[run] + place
        new = np.ones(len(at), bool)
        new[1:] = (run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1)
        begin = np.flatnonzero(new)
        if len(begin):
            last = np.maximum(at[np.append(begin[1:], len(at)) - 1], found["last"].fill_null(0).to_numpy()[run[begin]])
            spans = [ids[run[begin]], at[begin], last + windows.width]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in spans], ["id", "start", "end"])


def repeated_spans(docs: DataFrame, windows: Windows) -> DataFrame:
    """(id, starts, ends): spans of items covered by windows that occurred before.

    ``docs`` has distinct ids and texts as (id, text), and texts stand in the order of their ids.
    Spans may touch or overlap; texts without any are left out.
    """
    ship_package(docs.sparkSession, "llm")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in windows.runs(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(runs.anchor.view(np.int64)), pa.array(runs.times)], ["anchor", "n"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for runs in windows.runs(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(runs.anchor.view(np.int64)), pa.array(ids[runs.texts.first + runs.owner])],
                                                 ["anchor", "id"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for runs in windows.runs(batch.column("text")):
                hot = _chosen(runs, batch.column("hot"))
                cold = _chosen(runs, batch.column("anchors")) & ~hot
                single, of, _ = _ranges(runs.at[hot], runs.size[hot])
                own, single, last, of = _gathered(runs.sums(single, single + windows.width), single, of, windows.width)
                last = pa.array(last - runs.first[runs.owner[hot][of]])
                text = ids[runs.texts.first + runs.owner[hot][of]]
                known = _known(own, text)
                settled = pa.array(np.where(known, b"", None), pa.binary())
                for key, at, last, owner, packed in (
                        (runs.anchor[cold], runs.at[cold], pa.nulls(int(cold.sum()), pa.int64()), runs.owner[cold],
                         windows.pack(runs, runs.at[cold], runs.size[cold])),
                        (np.where(known, mix(text), own), single, last, runs.owner[hot][of], settled)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(ids[runs.texts.first + owner]), pa.array(at - runs.first[owner]),
                         last, packed], ["key", "id", "start", "last", "windows"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # runs of the last key, which the next batch may continue
        for batch in batches:
            settled = pc.fill_null(pc.equal(pc.binary_length(batch.column("windows")), 0), False)
            known, batch = batch.filter(settled), batch.filter(pc.invert(settled))
            yield pa.RecordBatch.from_arrays([known.column("id"), known.column("start"), pc.add(known.column("last"), windows.width)],
                                             ["id", "start", "end"])
            keys = batch.column("key").to_numpy()
            if not len(keys):
                continue
            last = int(np.argmax(keys == keys[-1]))
            if last or held and held[-1].column("key")[0].as_py() != keys[0]:
                yield _spans(pa.Table.from_batches([*held, batch.slice(0, last)]), windows)
                held = []
            held.append(batch.slice(last))
            if not batch.column("windows")[-1].is_valid:  # the first of these windows decides on all others
                yield _spans(pa.Table.from_batches(held), windows)
                held = [held[0].slice(0, 1)]
        if held:
            yield _spans(pa.Table.from_batches(held), windows)

    often = docs.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    hot = F.collect_set(F.when(F.col("n") > windows.hot, F.col("anchor"))).alias("hot")
    lists = docs.mapInArrow(name, "anchor long, id long").join(often, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"), hot)
    picked = docs.join(lists, "id").mapInArrow(pick, "key long, id long, start long, last long, windows binary")
    spans = picked.repartition("key").sortWithinPartitions("key", "id", "start").mapInArrow(settle, "id long, start long, end long")
    return spans.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

"""Remove long passages that occurred before, byte by byte or word by word.

``repeats`` finds the repeated windows; here they are cut out of the texts. Passages are judged
on the input, so the result does not depend on what else is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.buffers import text_slices, word_bounds
from llm.repeats import Windows, by_automaton, by_hash, byte_items, repeated_spans, word_items


def _keep(size: int, starts: list[int] | None, ends: list[int] | None) -> tuple[np.ndarray, int]:
    """Which of a text's items stay, and the number of maximal runs that go."""
    steps = np.zeros(size + 1, np.int64)
    if starts:
        np.add.at(steps, starts, 1)
        np.add.at(steps, ends, -1)
    gone = np.cumsum(steps)[:size] > 0
    return ~gone, int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def _cut(docs: DataFrame, windows: Windows, key: str, text: str) -> DataFrame:
    """(id, n_items, n_removed, n_spans, kept): what stays of every text, as bytes."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).filter("id is not null")
    of_bytes = windows.items is byte_items

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = batch.column("starts"), batch.column("ends")
            for part in text_slices(batch.column("text")):
                begin, end, first = word_bounds(part)
                rows = []
                for i in range(len(part)):
                    row = part.first + i
                    a, b = (part.starts if of_bytes else first)[i : i + 2].tolist()
                    stays, spans = _keep(b - a, starts[row].as_py(), ends[row].as_py())
                    if of_bytes:
                        kept = part.data[a:b][stays].tobytes()
                    elif spans:
                        kept = b" ".join(part.data[x:y].tobytes() for x, y in zip(begin[a:b][stays].tolist(), end[a:b][stays].tolist()))
                    else:
                        kept = b" ".join(part.data[part.starts[i] : part.starts[i + 1]].tobytes().split())
                    rows.append((b - a, int(np.count_nonzero(~stays)), spans, kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(part.first, len(part)), *columns],
                                                 ["id", "n_items", "n_removed", "n_spans", "kept"])

    found = docs.join(repeated_spans(docs, windows), "id", "left").select("id", "text", "starts", "ends")
    return found.mapInArrow(cut, "id long, n_items long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", key)


def drop_repeated_bytes(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text", hot: int = 10_000) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Texts stand in ascending ``key``, and strings never cross from one into the next. Returns
    (key, n_items, n_removed, n_spans, kept) with sizes in bytes; ``kept`` may break a character.
    A null text is empty. Keys are distinct integers; rows without one are left out, as are
    other columns.
    """
    return _cut(docs, Windows(byte_items, length, max(length // 3, 1), by_hash, hot), key, text)


def drop_repeated_words(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text", hot: int = 2_000) -> DataFrame:
    """Cut every word covered by ``length`` successive words that a text with a smaller ``key`` also has.

    Returns (key, n_items, n_removed, n_spans, kept) with sizes in words and ``kept`` joined by
    single spaces. Nulls, keys and other columns are treated as in ``drop_repeated_bytes``.
    """
    return _cut(docs, Windows(word_items, length, max(length // 4, 1), by_automaton, hot), key, text)

"""Quality classifier: logistic regression on hashed word n-grams.

Every word counts twice: as itself, and as its shape, in which letters, capitals and digits
are one mark each and other characters stand for themselves ("Fine!!" becomes "Aa!"). N-grams
of words and of shapes, and a mark for every word triple that the text has had before, are
hashed into one weight table. A text's score is the sparse dot product of its n-gram
frequencies with the weights. Training is follow-the-regularised-leader, one text at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.buffers import Hasher, Texts, lower_ascii, mix, repeated, text_slices, windows_within, word_bounds
from newsriver.session import ship_package

WEIGHTS = 1 << 18
#: Labelled texts that a model is fitted on, at most; they are picked evenly by a hash of their key.
FIT_ROWS = 8_000
#: Step size, its offset, and the strengths of the L1 and L2 penalties.
ALPHA, BETA, L1, L2, PASSES = 4.0, 1.0, 0.002, 0.01, 4

SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[ord("a") : ord("z") + 1] = SHAPE[128:] = ord("a")
SHAPE[ord("A") : ord("Z") + 1] = ord("A")
SHAPE[ord("0") : ord("9") + 1] = ord("0")


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all n-grams, and the text of each; a text's n-grams are not in order."""
    begin, end, first = word_bounds(texts)
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = Hasher(lower_ascii(texts.data))(begin, end)
    marks = SHAPE[texts.data]
    change = np.ones(len(marks), bool)
    change[1:] = marks[1:] != marks[:-1]
    change[begin] = True
    place = np.concatenate([[0], np.cumsum(change)])
    shapes = Hasher(marks[change])(place[begin], place[end])
    found, owners = [], []
    for kind, (items, widths) in enumerate(((words, (1, 2)), (shapes, (1, 2, 3)))):
        sums = Hasher(items)
        for width in widths:
            at, owner = windows_within(first, width)
            found.append(sums(at, at + width) + np.uint64(kind))
            owners.append(owner)
    at, owner = windows_within(first, 3)
    again = repeated(Hasher(words)(at, at + 3) ^ mix(owner))[1]
    found.append(np.full(int(again.sum()), 1, np.uint64))
    owners.append(owner[again])
    return (np.concatenate(found) >> np.uint64(8)).astype(np.int64) % WEIGHTS, np.concatenate(owners)


def examples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct features and their frequencies per word."""
    for part in text_slices(texts):
        index, owner = features(part)
        order = np.lexsort((index, owner))
        bounds = np.searchsorted(owner[order], np.arange(len(part) + 1))
        words = np.diff(word_bounds(part)[2])
        for n, a, b in zip(words, bounds[:-1], bounds[1:]):
            own, count = np.unique(index[order[a:b]], return_counts=True)
            yield own, count / max(n, 1)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float = 0.0

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> QualityModel:
        """Weights after a few passes; without labelled texts every score is one half."""
        z, squares, size = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1), WEIGHTS
        rows = [(np.append(i, size), np.append(x, 1.0)) for i, x in examples(texts)]

        def solve(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
            return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(squares)) / ALPHA + L2))

        for _ in range(PASSES):
            for (index, x), label in zip(rows, labels):
                w = solve(z[index], squares[index])
                g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
                step = (np.sqrt(squares[index] + g * g) - np.sqrt(squares[index])) / ALPHA
                z[index] += g - step * w
                squares[index] += g * g
        weights = solve(z, squares)
        return cls(weights[:size].astype(np.float32), float(weights[size]))

    def score(self, column: pa.Array) -> np.ndarray:
        scores = [np.zeros(0)]
        for part in text_slices(column):
            index, owner = features(part)
            words = np.diff(word_bounds(part)[2])
            total = np.bincount(owner, self.weights[index], minlength=len(part)) / np.maximum(words, 1)
            scores.append(1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30))))
        return np.concatenate(scores)


def fit_model(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
              rows: int = FIT_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents; null labels don't count, nor labels without a document."""
    marks = labels.select(F.col(key).alias("_id"), F.col(label).cast("double").alias("_label")).dropna()
    marks = marks.orderBy(F.xxhash64("_id"), "_id").limit(rows)
    sample = (docs.select(F.col(key).alias("_id"), F.col(text).cast("string").alias("_text"))
              .join(F.broadcast(marks), "_id").select("_id", "_text", "_label").toArrow())
    order = np.argsort(mix(sample["_id"].to_numpy()), kind="stable")
    sample = sample.take(order)
    return QualityModel.fit(sample["_text"], sample["_label"].to_numpy())


def quality_score(text: Column, model: QualityModel, docs: DataFrame) -> Column:
    """Score between 0 and 1 of each text, null and empty ones included; higher is better."""
    ship_package(docs.sparkSession, "llm")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return F.arrow_udf(_scorer(sent), "double")(text.cast("string")).alias("score")


def _scorer(sent) -> Callable[[pa.Array], pa.Array]:
    def score(column: pa.Array) -> pa.Array:
        return pa.array(sent.value.score(column), pa.float64())

    return score

"""Quality rules as a ledger: every rule is judged once, policies are applied afterwards.

``ledger`` measures each text and sets one bit for each rule that it fails. A policy is a
named, versioned choice of rules, so a new policy, or the question what a rule costs, needs
only bit operations on the stored ledger and no second look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.buffers import SPACE, Hasher, covered, mix, per_text, repeated, text_slices, windows_within, word_bounds
from newsriver.session import ship_package

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def rules() -> dict[str, Column]:
    """When a text fails each rule. The order gives the bits: add new rules at the end."""
    m = {name: F.col(name) for name in MEASURES}
    return {
        "few_words": m["n_words"] < 50,
        "repeated_words": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "symbols": 100 * m["n_symbols"] > 25 * m["n_words"],
        "capitals": 100 * m["n_capitals"] > 40 * m["word_chars"],
        "repeated_lines": 100 * m["n_dup_lines"] > 40 * m["n_lines"],
    }


@dataclass(frozen=True)
class Policy:
    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        order = list(rules())
        return sum(1 << order.index(rule) for rule in self.rules)

    def keeps(self, failures: str = "failures") -> Column:
        return F.col(failures).bitwiseAND(F.lit(self.mask)) == 0


def failure_bits() -> Column:
    """A number with bit k set if the measures fail rule k."""
    bits = [F.when(failed, F.lit(1 << k)).otherwise(F.lit(0)) for k, failed in enumerate(rules().values())]
    return sum(bits[1:], bits[0]).cast("long")


def base_policy() -> Policy:
    return Policy("base", 1, ("few_words", "repeated_words"))


def web_policy() -> Policy:
    return Policy("web", 1, tuple(rules()))


def measure(column: pa.Array) -> pa.Array:
    """The measures of every text: white-space separated words, and the text's lines."""
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in MEASURES]
    for texts in text_slices(column):
        data, starts, n = texts.data, texts.starts, len(texts)
        begin, end, first = word_bounds(texts)
        windows, owner = windows_within(first, 3)
        grams = Hasher(Hasher(data)(begin, end))(windows, windows + 3) ^ mix(owner)
        again = covered(windows[repeated(grams)[0]], 3, len(begin))
        bounds = np.unique(np.concatenate([starts, np.flatnonzero(data == 10) + 1]))
        line, stop = bounds[:-1], bounds[1:] - (data[bounds[1:] - 1] == 10)
        worded = np.searchsorted(begin, stop) > np.searchsorted(begin, line)
        line_owner = np.searchsorted(starts, line[worded], "right") - 1
        lines = Hasher(data)(line[worded], stop[worded])
        doubles = repeated(lines ^ mix(line_owner))[1]
        letters = per_text(~SPACE[data] & ((data & 0xC0) != 0x80), starts)
        values = [np.diff(first), letters, per_text(SYMBOLS[data], starts), np.bincount(line_owner[doubles], minlength=n),
                  per_text(again, first), np.bincount(line_owner, minlength=n), per_text(CAPITALS[data], starts)]
        for store, value in zip(found, values):
            store.append(value)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in found], MEASURES)


def ledger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, the measures, failures): one row per document, bit k of ``failures`` set by rule k.

    A null or empty text measures zero everywhere. Null and repeated keys stay as they are,
    and other columns are left out.
    """
    ship_package(docs.sparkSession, "llm")
    judge = F.arrow_udf(measure, ", ".join(f"{name} long" for name in MEASURES)).asNondeterministic()  # once per text
    measured = docs.select(F.col(key).alias("key"), judge(F.col(text).cast("string")).alias("m")).select("key", "m.*")
    return measured.withColumn("failures", failure_bits()).withColumnRenamed("key", key)


def filter_documents(docs: DataFrame, policy: Policy, text: str = "text") -> DataFrame:
    """The rows whose text the policy keeps by its failure bits, all columns as they were."""
    ship_package(docs.sparkSession, "llm")
    judge = F.arrow_udf(measure, ", ".join(f"{name} long" for name in MEASURES)).asNondeterministic()
    row = F.struct(*docs.columns).alias("row")
    return (docs.select(row, judge(F.col(text).cast("string")).alias("m")).select("row", "m.*")
            .select("row", failure_bits().alias("failures")).filter(policy.keeps()).select("row.*"))


def ablation(judged: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents it rejects, and those that no other rule would."""
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    rule = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                               for k, name in enumerate(rules()) if name in policy.rules])).alias("r")
    counts = judged.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))  # at most one row for each mix of rules
    return (counts.select("failed", "n", rule).select("failed", "n", "r.*").groupBy("rule", "bit")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_alone"))
            .orderBy("bit").drop("bit"))

"""Bulk writes to a store outside Spark, such as a search server."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)
#: Takes changes as dicts and returns for each its error, or None. It runs on the executors, and must bear being sent a change twice.
Send = Callable[[list[dict[str, Any]]], list[str | None]]


def sent(changes: DataFrame, send: Send | None = None, batch: int = 500) -> DataFrame:
    """The changes with ``error``: null for those that arrived. Without ``send`` nothing is sent, and nothing fails.

    Every task sends its own rows, at most ``batch`` at once. If a call fails, all of its changes have failed. Write the result once, to a
    store: each evaluation sends the changes again.
    """
    if send is None:
        return changes.withColumn("error", F.lit(None).cast("string"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, batch):
                part = rows.slice(start, batch)
                try:
                    errors = list(send(part.to_pylist()))
                    if len(errors) != part.num_rows:
                        raise ValueError(f"{len(errors)} results for {part.num_rows} changes")
                except Exception as problem:
                    LOG.warning("a bulk write of %d changes failed: %s", part.num_rows, problem)
                    errors = [f"{type(problem).__name__}: {problem}"] * part.num_rows
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(errors, pa.string())], [*part.schema.names, "error"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in changes.schema)
    return changes.mapInArrow(work, f"{schema}, error string")

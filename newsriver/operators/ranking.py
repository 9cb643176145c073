"""Counting and ranking helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], partition_by: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group in ``order`` and number them from 1.

    With a group key Spark plans a partial per-group limit before the shuffle
    (WindowGroupLimit), so a group never sends more than ``k`` rows per input
    partition to its final task, however hot the group is.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    if not partition_by:
        # A global top-k: plan it as TakeOrderedAndProject, then number the k rows.
        df = df.orderBy(*order).limit(k)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def by_count_then_key(count_col: str, key_col: str) -> list[Column]:
    """Count descending, then key ascending in code-point order (binary string order)."""
    return [F.col(count_col).desc(), F.col(key_col).asc()]

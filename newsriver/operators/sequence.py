"""Dense, gap-free numbering in a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsriver.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column], start: int = 1, col: str = "seq") -> DataFrame:
    """Add ``col`` = start, start+1, ... following ``order`` (a total order).

    The rows are range-partitioned and sorted once and checkpointed; one small
    job counts rows per partition (one row per partition reaches the driver), and
    each row's number is its partition's offset plus its position inside the
    partition, taken from ``monotonically_increasing_id``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    s = (df.orderBy(*order)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mono", F.monotonically_increasing_id())
         .checkpoint())
    counts = sorted((r["_pid"], r["_n"]) for r in
                    s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, acc = [], 0
    for pid, n in counts:
        offsets.append((pid, acc))
        acc += n
    off = spark.createDataFrame(offsets, "_pid int, _off bigint")
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (s.join(F.broadcast(off), "_pid")
            .withColumn(col, (F.lit(start) + F.col("_off") + local).cast("bigint"))
            .drop("_pid", "_mono", "_off"))


def with_previous(df: DataFrame, key: str, order: list[str], *columns: str) -> DataFrame:
    """Add ``seq``, a running number by ``key`` and ``order``, and ``previous``: the given
    columns of the row before it with the same key, null for the first.

    Rows meet their predecessor by number, so one key may hold any share of the rows.
    """
    rows = number_rows(df, [F.col(key), *map(F.col, order)])
    before = rows.select((F.col("seq") + 1).alias("seq"), F.col(key).alias("_key"), F.struct(*columns).alias("previous"))
    rows = rows.join(before, "seq", "left")
    return rows.withColumn("previous", F.when(F.col("_key") == F.col(key), F.col("previous"))).drop("_key")

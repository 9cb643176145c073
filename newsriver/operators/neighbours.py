"""Nearest neighbours by cosine similarity, computed in tiles.

Rows are grouped by a key (one key for the exact search, a category, or a coarse
cluster for the approximate one) and cut into blocks of about ``block`` rows. A task
multiplies one block by another with numpy and emits only the best ``k`` candidates
per row, so no pair list is ever materialised and no task holds more than two blocks,
however large or skewed a key is. A final per-row top-k merges the tiles.

When every row is compared with all others of its key, each block is stored once and
read by the tasks that need it: vectors are shuffled once, however many tiles there are.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsriver.operators.ranking import top_k
from newsriver.session import checkpoint_root, ship_package

PAIR_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("other_id", T.LongType()),
                            T.StructField("similarity", T.DoubleType())])


def _unit(rows) -> np.ndarray:
    m = np.stack([np.asarray(r, dtype=np.float64) for r in rows]) if len(rows) else np.zeros((0, 1))
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return m / norms


def best_pairs(q_ids, q_vecs, d_ids, d_vecs, k: int, digits: int | None = None):
    """Top ``k`` (similarity desc, other id asc) data rows for each query row,
    never the row itself. With ``digits``, similarities are rounded before they are ranked."""
    if len(q_ids) == 0 or len(d_ids) == 0:
        return [], [], []
    sims = _unit(q_vecs) @ _unit(d_vecs).T
    return _best(sims if digits is None else np.round(sims, digits), q_ids, np.asarray(d_ids, dtype=np.int64), k)


def _best(sims: np.ndarray, q_ids, d_ids: np.ndarray, k: int) -> tuple[list, list, list]:
    """The same from a matrix of similarities."""
    out_i, out_o, out_s = [], [], []
    for row, qid in enumerate(q_ids):
        s = sims[row].copy()
        s[d_ids == qid] = -np.inf
        m = min(k, int(np.isfinite(s).sum()))
        if m == 0:
            continue
        cut = np.partition(s, len(s) - m)[len(s) - m]
        cand = np.nonzero(s >= cut)[0]
        order = np.lexsort((d_ids[cand], -s[cand]))[:m]
        for j in cand[order]:
            out_i.append(int(qid))
            out_o.append(int(d_ids[j]))
            out_s.append(float(s[j]))
    return out_i, out_o, out_s


def tiled_pairs(queries: DataFrame, data: DataFrame, k: int, block: int = 1024, digits: int | None = None) -> DataFrame:
    """(id, other_id, similarity) candidates from every (key, query block, data
    block) tile; ``queries`` and ``data`` have columns key, id, vec."""
    # Fresh aliases keep the two sides apart when both come from one DataFrame.
    queries = queries.select(*[F.col(c).alias(c) for c in ("key", "id", "vec")])
    data = data.select(*[F.col(c).alias(c) for c in ("key", "id", "vec")])
    qc = queries.groupBy("key").agg(F.count(F.lit(1)).alias("qn"))
    dc = data.groupBy("key").agg(F.count(F.lit(1)).alias("dn"))
    # One row per key: a bounded table (keys are a single value or coarse clusters).
    sizes = qc.join(dc, "key").select("key", F.ceil(F.col("qn") / block).cast("int").alias("qparts"),
                                      F.ceil(F.col("dn") / block).cast("int").alias("dparts"))
    qx = (queries.join(F.broadcast(sizes), "key")
          .withColumn("qsub", F.pmod(F.xxhash64("id"), F.col("qparts")).cast("int"))
          .withColumn("dsub", F.explode(F.sequence(F.lit(0), F.col("dparts") - 1))))
    dx = (data.join(F.broadcast(sizes), "key")
          .withColumn("dsub", F.pmod(F.xxhash64("id"), F.col("dparts")).cast("int"))
          .withColumn("qsub", F.explode(F.sequence(F.lit(0), F.col("qparts") - 1))))

    def tile(qpdf: pd.DataFrame, dpdf: pd.DataFrame) -> pd.DataFrame:
        i, o, s = best_pairs(list(qpdf["id"]), list(qpdf["vec"]), list(dpdf["id"]), list(dpdf["vec"]), k, digits)
        return pd.DataFrame({"id": pd.Series(i, dtype="int64"), "other_id": pd.Series(o, dtype="int64"),
                             "similarity": pd.Series(s, dtype="float64")})

    cols = ["key", "qsub", "dsub", "id", "vec"]
    return (qx.select(*cols).groupBy("key", "qsub", "dsub")
            .cogroup(dx.select(*cols).groupBy("key", "qsub", "dsub"))
            .applyInPandas(tile, PAIR_SCHEMA))


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """A block's rows as one row: its key, ids and matrix of vectors."""
    packed = {}
    for name, values in (("ids", rows["id"].to_numpy(np.int64)), ("vecs", np.stack(rows["vec"].tolist()))):
        np.save(file := io.BytesIO(), values, allow_pickle=False)
        packed[name] = [file.getvalue()]
    return pd.DataFrame({"key": rows["key"].iloc[:1].tolist(), **packed})


def _unpack(value: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(value.as_buffer()), allow_pickle=False)


def mutual_pairs(rows: DataFrame, k: int, block: int = 1024, digits: int | None = None, stored: int = 16384) -> DataFrame:
    """(id, other_id, similarity) candidates from comparing all rows (key, id, vec) of each key with each other.

    Each two blocks are multiplied once, for the rows of both. Blocks are stored in partitions of about
    ``stored`` rows, and a task reads two of these.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    # One row per key: a bounded table (keys are a single value or categories).
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n = sizes.agg(F.sum("n")).first()[0] or 0
    partitions = max(math.ceil(n / stored), math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism)))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / block))
    packed = T.StructType([rows.schema["key"], T.StructField("ids", T.BinaryType()), T.StructField("vecs", T.BinaryType())])
    blocks = (rows.join(F.broadcast(sizes), "key").select("key", part.alias("part"), "id", "vec")
              .groupBy("key", "part").applyInPandas(_pack, packed)
              .coalesce(partitions).withColumn("block", F.monotonically_increasing_id()).checkpoint())
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns])
    # Each pair of partitions is a task that reads the stored blocks, without a shuffle.
    pairs = blocks.hint("shuffle_replicate_nl").join(
        others, (F.col("key") == F.col("other_key")) & (F.col("block") <= F.col("other_block")))

    def found(best: tuple[list, list, list]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays(list(map(pa.array, best, kinds)), PAIR_SCHEMA.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, *values in zip(*batch.columns):
                ids, vecs, other_ids, other_vecs = map(_unpack, values)
                sims = _unit(vecs) @ _unit(other_vecs).T
                sims = sims if digits is None else np.round(sims, digits)
                yield found(_best(sims, ids, other_ids, k))
                if not same.as_py():
                    yield found(_best(np.ascontiguousarray(sims.T), other_ids, ids, k))

    same = (F.col("block") == F.col("other_block")).alias("same")
    return pairs.select(same, "ids", "vecs", "other_ids", "other_vecs").mapInArrow(compare, PAIR_SCHEMA)


def merge_top(pairs: DataFrame, k: int) -> DataFrame:
    """(id, rank, other_id, similarity): the ``k`` best per id, ties by other id."""
    ranked = top_k(pairs, k, [F.col("similarity").desc(), F.col("other_id").asc()], partition_by=["id"])
    return ranked.select("id", F.col("rank").cast("int"), "other_id", "similarity")


def exact(vectors: DataFrame, k: int = 5, block: int = 1024) -> DataFrame:
    """Exact top-``k`` cosine neighbours of every row among all other rows."""
    v = vectors.select(F.lit(0).alias("key"), "id", F.col("embedding").alias("vec"))
    return merge_top(mutual_pairs(v, k, block), k)

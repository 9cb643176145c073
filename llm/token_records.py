"""Token-ID output: texts encoded once and stored as checksummed binary records.

A shard is a file of records in ascending key order. One record is

    payload length   8 bytes, little-endian
    length checksum  4 bytes, masked CRC-32 of the eight bytes before
    payload          key (8 bytes, signed), then the token ids (2 or 4 bytes each)
    payload checksum 4 bytes, masked CRC-32 of the payload
    line feed        1 byte

A checksum is masked (rotated by 15 bits, plus a constant), so that data which itself
holds checksums stays safe. The index, a Parquet table beside the shards, names the file,
offset and size of every record: a training job shuffles the index and reads records in
that order. It is made from the files as committed and checks every record on the way.

Spark's own writer stores the records. It works with any file system Spark knows, and a
task that is lost and run again leaves no second copy.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm.buffers import BASE_2, SPACE, Hasher, text_slices
from newsriver.session import ship_package

SHARD_BYTES = 32 << 20
MASK_DELTA = 0xA282EAD8
HEAD = struct.Struct("<QI")
#: Distinct words whose ids a worker keeps; beyond it, the worker starts afresh.
KEPT_WORDS = 3_000_000
INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, n_bytes int, n_tokens long, ids_crc32 long, before long"


def masked_crc(data: bytes | memoryview) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def _cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each word begins, white space before it included.

    Byte-level BPE never joins bytes across the start of white space, so such pieces can be
    encoded one by one. Behind characters whose first byte they share with a non-ASCII
    space no cut is made: a run of mixed white space has to stay whole.
    """
    n = len(data)
    space = SPACE[data]
    plain = (data > 0x20) & (data < 0x7F)
    plain[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    plain[2:] |= (data[:-2] >= 0xE4) & (data[:-2] < 0xF0)
    plain[3:] |= data[:-3] >= 0xF0
    cut = np.zeros(n + 1, bool)
    cut[1:n] = space[1:] & plain[:-1]
    cut[starts] = True
    return np.flatnonzero(cut)


class WordEncoder:
    """Encodes whole texts, calling the tokenizer once for each distinct word it meets."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.forget()

    def forget(self) -> None:
        self.keys, self.checks = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _learn(self, data: bytes, keys, checks, begin, end) -> None:
        found = self.tokenizer.encode_batch_fast([data[b:e].decode() for b, e in zip(begin.tolist(), end.tolist())],
                                                 add_special_tokens=False)
        ids = [x.ids for x in found]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), self.dtype, int(count.sum()))])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.checks = np.insert(self.keys, at, keys), np.insert(self.checks, at, checks)
        self.first, self.count = np.insert(self.first, at, first), np.insert(self.count, at, count)

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin."""
        if not len(data):
            return np.zeros(0, self.dtype), np.zeros(len(starts), np.int64)
        cuts = _cuts(data, starts)
        begin, end = cuts[:-1], cuts[1:]
        keys, checks = Hasher(data)(begin, end), Hasher(data, BASE_2)(begin, end)
        distinct, at, word = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_WORDS:
            self.forget()
        place = np.searchsorted(self.keys, distinct)
        new = place == len(self.keys)
        new[~new] = self.keys[place[~new]] != distinct[~new]
        if new.any():
            self._learn(data.tobytes(), distinct[new], checks[at[new]], begin[at[new]], end[at[new]])
            place = np.searchsorted(self.keys, distinct)
        place = place[word]
        if not np.array_equal(self.checks[place], checks):  # two words share a hash: encode these texts as they are
            raw = data.tobytes()
            whole = self.tokenizer.encode_batch_fast([raw[b:e].decode() for b, e in zip(starts[:-1], starts[1:])],
                                                     add_special_tokens=False)
            lengths = [len(x.ids) for x in whole]
            return np.array([i for x in whole for i in x.ids], self.dtype), np.cumsum([0, *lengths])
        count = self.count[place]
        ends = np.cumsum(count)
        take = np.arange(ends[-1]) + np.repeat(self.first[place] - ends + count, count)
        return self.ids[take], np.concatenate([[0], ends])[np.searchsorted(begin, starts)]


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """One per worker process, so that later tasks know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def frame(key: int, ids: np.ndarray) -> bytes:
    payload = struct.pack("<q", key) + ids.tobytes()
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload)), b"\n"))


def records(content: bytes, id_type: str) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(key, offset, size, ids) of each record of a shard; a damaged record raises ValueError."""
    view, at = memoryview(content), 0
    while at < len(view):
        size, check = HEAD.unpack_from(view, at) if len(view) - at > HEAD.size else (0, -1)
        end = at + HEAD.size + size
        payload = view[at + HEAD.size : end]
        if check != masked_crc(view[at : at + 8]) or end + 5 > len(view) or struct.unpack_from("<I", view, end)[0] != masked_crc(payload):
            raise ValueError(f"damaged record at byte {at}")
        yield struct.unpack_from("<q", payload)[0], at, end + 5 - at, np.frombuffer(payload[8:], id_type)
        at = end + 5


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 0, key: str = "doc_id",
                  text: str = "text", shard_bytes: int = SHARD_BYTES, ordered: bool = True) -> DataFrame:
    """Encode ``text`` of every row and write shards and index below ``path``; returns the index.

    Shards follow each other in ascending ``key``, where equal keys keep no order among
    themselves; without ``ordered`` the rows stay in the partitions and the order they have, and a row without a key is stored under -1. A null text counts as empty.
    ``end_id`` closes every document (none if null). ``tokenizer`` is a definition file of
    the tokenizers library on the submitting machine. No rows give an empty index.
    """
    spark = docs.sparkSession
    ship_package(spark, "llm")
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text())
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("key"), F.col(text).cast("string").alias("text"))
    if ordered:
        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // shard_bytes))
        rows = rows.repartitionByRange(shards, "key").sortWithinPartitions("key")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        tail = np.array([] if end_id is None else [end_id], words.dtype)
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for part in text_slices(batch.column("text")):
                ids, first = words.encode(part.data, part.starts)
                out = [frame(keys[part.first + i], np.concatenate([ids[first[i] : first[i + 1]], tail]))[:-1] for i in range(len(part))]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (rows.mapInArrow(encode, "record binary")
     .select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\n").text(f"{path}/shards"))
    id_type = encoder(definition.value).dtype.str
    index_shards(spark, path, id_type).write.parquet(f"{path}/index")
    return read_index(spark, path)


def index_shards(spark: SparkSession, path: str, id_type: str) -> DataFrame:
    """Read every record of the shards: its place, number of ids, their checksum, and ids before it in its shard."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                name, before, rows = file.rpartition("/")[2], 0, []
                for key, offset, size, ids in records(content.as_buffer(), id_type):
                    rows.append((key, int(name.split("-")[1]), name, offset, size, len(ids), zlib.crc32(ids.astype("<u4")), before))
                    before += len(ids)
                kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, kinds)],
                                                 [c.split()[0] for c in INDEX_SCHEMA.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/shards")
    return files.select("path", "content").mapInArrow(read, INDEX_SCHEMA)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index with ``start``, the number of ids in all records before this one."""
    index = spark.read.parquet(f"{path}/index")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("held"))  # one row a file
    shards = shards.select("shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("shard_start"))
    return (index.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32",
                    "file", "offset", "n_bytes"))

"""Exact round trip of texts through token records. All texts are made up."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from llm.token_records import frame, read_index, records, write_records

TEXTS = [None, "", " ", "one", "  two  spaces ", "tab\tand\nline", "é à ü", "no-break\u00a0 space  x", "日本 語\u3000 x",
         "it's <|endoftext|> text", "word " * 3000, "one", "\x85 \x1c a"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("ordered", [True, False])
def test_round_trip(spark, tmp_path, tokenizer, ordered):
    rows = [(7 * i % 13, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no key", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)
    index = write_records(docs, str(tmp_path / "out"), tokenizer, ordered=ordered).collect()
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    want = {(-1 if k is None else k): [*plain.encode(t or "", add_special_tokens=False).ids, 0] for k, t, _ in rows}
    assert {r.doc_id: r.n_tokens for r in index} == {k: len(v) for k, v in want.items()}
    for r in index:  # a shuffled read: one record straight from its place
        with open(tmp_path / "out" / "shards" / r.file, "rb") as shard:
            shard.seek(r.offset)
            [(key, _, _, ids)] = records(shard.read(r.n_bytes), "<u2")
        assert (key, ids.tolist()) == (r.doc_id, want[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(want[r.doc_id], "<u4").tobytes())
    before = 0
    for r in sorted(index, key=lambda r: r.doc_id if ordered else r.start):
        assert r.start == before
        before += r.n_tokens
    assert read_index(spark, str(tmp_path / "out")).count() == len(rows)


def test_damage_is_noticed():
    good = frame(5, np.array([1, 2, 3], "<u2"))
    assert [(k, i.tolist()) for k, _, _, i in records(good + good, "<u2")] == [(5, [1, 2, 3])] * 2
    for place in (0, 9, 20, len(good) - 2):
        bad = bytearray(good)
        bad[place] ^= 1
        with pytest.raises(ValueError):
            list(records(bytes(bad), "<u2"))


def test_empty_table(spark, tmp_path, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_records(docs, str(tmp_path / "none"), tokenizer).collect() == []

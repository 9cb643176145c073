"""The corpus pipeline, stage by stage, on a small table. All texts are made up."""

import random

from corpus_pipeline import STAGES, run


def test_stages(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))
    item = text(40)
    texts = [text(120) for _ in range(30)]
    texts += [texts[0], texts[1] + " more", f"{text(200)} {item} {text(9)}", "short", None, text(60) + " &&&" * 90]
    docs = spark.createDataFrame([(i, t, "en", "a" if i % 3 else None, 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    kept = []
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[:3] == [{*range(33)}, {*range(30), 32}, {*range(30)}]
    assert kept[3] <= kept[2]
    index = run(spark, root).collect()
    assert {r.doc_id for r in index} == kept[3]


def test_odd_table(spark, odd_root):
    assert run(spark, odd_root).count() > 0

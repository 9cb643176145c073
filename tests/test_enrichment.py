"""A model that fails on one text changes only that text's own field and flag."""

from newsriver import vocab
from newsriver.plans.enrich import Enricher


def test_steps_fail_alone(spark, sf01_root):
    def categories(texts):
        if "bad category" in texts:
            raise ValueError("made-up failure")
        return ["경제"] * len(texts)

    def keywords(texts):
        return [None if t == "bad keywords" else t.split() for t in texts]

    def embeddings(texts):
        return [[float("nan") if t == "bad embedding" else 1.0] * vocab.EMBEDDING_DIM for t in texts]

    texts = ["good one", "bad category", "bad keywords", "bad embedding", "", None]
    inputs = spark.createDataFrame(list(enumerate(texts)), "msg_offset long, model_input string").coalesce(1)
    enricher = Enricher(spark, sf01_root, category=categories, keywords=keywords, embedding=embeddings)
    got = {r.msg_offset: r for r in enricher.apply(inputs).collect()}
    assert [(r.category_failed, r.keywords_failed, r.embedding_failed) for _, r in sorted(got.items())] == [
        (False, False, False), (True, False, False), (False, True, False), (False, False, True), (False, False, False), (False, False, False)]
    assert [got[n].category for n in range(4)] == ["경제", vocab.UNCLASSIFIED, "경제", "경제"]
    assert [got[n].keywords for n in (0, 2, 4)] == [["good", "one"], [], []]
    assert [len(got[n].embedding) for n in (0, 3)] == [vocab.EMBEDDING_DIM, 0]

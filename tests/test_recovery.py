"""Recovered articles against plain Python. The models are made up for the tests."""

import json
import os
from collections import defaultdict

import pytest

from newsriver import vocab
from newsriver.plans import collect, recovery, report, stores, topic, trends
from newsriver.plans.enrich import Enricher
from newsriver.sources.jsontext import strict_loads


@pytest.fixture(params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def landed(spark, root, reasons):
    """The earliest dated record of each link, among those with the given reasons for rejection."""
    dated = {(r.file_name, r.modified_at, r.link): r.write_ts for r in report.landed_records(spark, root).collect()}
    wanted = {(r.file_name, r.modified_at, r.link) for r in trends.check_constraints(spark, root).collect() if r.reasons == reasons}
    first = {}
    for f in sorted(spark.read.parquet(f"{root}/landing_files.parquet").collect(), key=lambda f: (f.modified_at, f.file_name, f.body)):
        try:
            record = strict_loads(f.body)
        except ValueError:
            continue
        key = (f.file_name, f.modified_at, record.get("link")) if isinstance(record, dict) else None
        if key in wanted and key in dated:
            try:
                words = json.loads(record.get("keywords") or "null")
            except ValueError:
                words = None
            words = [w for w in words if isinstance(w, str)] if isinstance(words, list) else []
            first.setdefault(key[2], (record["title"], record["writer"], dated[key], record["category"], record["content"], words, record.get("embedding")))
    return first


def test_recover_rejected_articles(spark, root, tmp_path):
    store = {r.url: r.id for r in spark.read.parquet(f"{root}/news_article.parquet").select("id", "url").collect()}
    want = {link: r[:6] for link, r in landed(spark, root, ["embedding_width"]).items() if link not in store}
    rows = recovery.recover_rejected_articles(spark, root, str(tmp_path)).collect()
    assert {r.url: (r.title, r.writer, r.write_date, r.category, r.content, r.keywords) for r in rows} == want and len(rows) == len(want)
    assert all(len(r.embedding) == vocab.EMBEDDING_DIM and r.id > max(store.values()) for r in rows) and len({r.id for r in rows}) == len(rows)
    docs = stores.search_index(spark, root, str(tmp_path)).select("id").collect()
    assert all(sum(d.id == r.id for d in docs) == 1 for r in rows)
    assert recovery.recover_rejected_articles(spark, root, str(tmp_path)).isEmpty()


def test_restore_article_store(spark, root, tmp_path):
    docs, urls = spark.read.parquet(f"{root}/search_docs.parquet").select("id", "url").collect(), defaultdict(set)
    for d in docs:
        if d.id is not None and d.url is not None:
            urls[d.id].add(d.url)
    index_ids = defaultdict(list)
    for i, names in urls.items():
        if len(names) == 1:
            index_ids[min(names)].append(i)
    want = {link: (*r[:6], min(index_ids[link], default=None)) for link, r in landed(spark, root, []).items()}
    rows = recovery.restore_article_store(spark, root, str(tmp_path)).collect()
    assert {r.url: (r.title, r.writer, r.write_date, r.category, r.content, r.keywords, r.index_id) for r in rows} == want and len(rows) == len(want) > 0
    assert len({r.id for r in rows}) == len(rows) and all(len(r.embedding) == vocab.EMBEDDING_DIM for r in rows)
    top = max(urls)
    assert all(r.id == r.index_id if r.index_id is not None else r.id > top for r in rows)


def test_load_missed_articles(spark, odd_root, tmp_path):
    models = Enricher(spark, odd_root, category=lambda texts: ["경제"] * len(texts), keywords=lambda texts: [["a"]] * len(texts),
                      embedding=lambda texts: [[1.0] * vocab.EMBEDDING_DIM] * len(texts))
    store = {r.url: r.id for r in spark.read.parquet(f"{odd_root}/news_article.parquet").select("id", "url").collect()}
    sent = collect.collect_news(spark, odd_root).orderBy("seq").collect()
    valid = [m for m in sent if None not in (m.title, m.link, m.summary, m.published)]
    want = [(m.link, m.title, m.author or "Unknown", m.content or m.summary) for m in valid
            if m.link not in store and len(m.title) <= 200 and len(m.link) <= 200 and len(m.author or "") <= 255]
    rows = recovery.load_missed_articles(spark, odd_root, str(tmp_path), models).orderBy("id").collect()
    assert [(r.url, r.title, r.writer, r.content) for r in rows] == want and rows[0].id > max(store.values())
    assert recovery.load_missed_articles(spark, odd_root, str(tmp_path), models).isEmpty()


def test_backfill_article_bodies(spark, root, tmp_path):
    def models(word):
        return Enricher(spark, root, category=lambda texts: ["경제"] * len(texts), keywords=lambda texts: [[word]] * len(texts),
                        embedding=lambda texts: [None] * len(texts))

    wh, before = str(tmp_path), {r.id: r for r in spark.read.parquet(f"{root}/news_article.parquet").collect()}
    summaries = {(m.link, m.summary) for m in topic.parse_messages(spark, root).collect() if m.parse_ok and not m.content}
    bodies = {r.url: r.content for r in collect.fetched_contents(spark, root).collect()}
    want = {i: bodies[a.url] for i, a in before.items()
            if (a.url, a.content) in summaries and bodies.get(a.url, "").strip() and bodies[a.url] != a.content}

    def refuse(changes):
        return ["busy"] * len(changes)

    indexed = {d.id for d in stores.search_index(spark, root).select("id").collect()}
    first = recovery.backfill_article_bodies(spark, root, wh, models("a"), refuse).collect()
    assert {r.id for r in first} == want.keys() - indexed
    second = recovery.backfill_article_bodies(spark, root, wh, models("b")).collect()
    assert {r.id: r.content for r in first + second} == want and len(first + second) == len(want)
    assert recovery.backfill_article_bodies(spark, root, wh, models("c")).isEmpty()
    after = {r.id: r for r in stores.articles(spark, root, wh).collect()}
    assert after.keys() == before.keys()
    for i, a in after.items():
        old = before[i]
        assert (a.url, a.title, a.writer, a.write_date, a.embedding) == (old.url, old.title, old.writer, old.write_date, old.embedding)
        assert (a.content, a.category) == ((want[i], "경제") if i in want else (old.content, old.category))
    docs = [d for d in stores.search_index(spark, root, wh).select("id", "content", "keywords").collect() if d.id in want.keys() & indexed]
    assert all((d.content, d.keywords) == (want[d.id], ["b"]) for d in docs)
    assert want or root.endswith("odd")

"""Scheduled jobs over tables that grow between runs. The added rows are made up for the test."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from newsriver import vocab
from newsriver.functions import dates
from newsriver.plans import collect, index, ingest, report, stores
from newsriver.plans.enrich import Enricher

TABLES = ["news_messages", "news_article", "search_docs", "landing_files", "feed_polls", "page_fetches", "category_labels"]
NOW = datetime(2026, 3, 14, 3, tzinfo=timezone.utc)
FEED = """<rss version="2.0"><channel><item><title>New</title><link>https://news.example/new-link</link>
<description>d</description></item></channel></rss>"""


@pytest.fixture
def root(spark, odd_root, tmp_path):
    for name in TABLES:
        spark.read.parquet(f"{odd_root}/{name}.parquet").write.parquet(f"{tmp_path}/in/{name}.parquet")
    return f"{tmp_path}/in"


def add(spark, root, name, **values):
    path = f"{root}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema).write.mode("append").parquet(path)


def test_each_run_takes_what_is_new(spark, root, tmp_path):
    wh = f"{tmp_path}/warehouse"

    def run():
        before = stores.articles(spark, root, wh).count()
        sent = [r.link for r in collect.collect_news(spark, root, wh).collect()]
        added = ingest.ingest_news(spark, root, wh).count() - before
        top = {r.keyword for r in report.daily_keyword_report(spark, root, "2026-03-15", wh).collect()}
        kept = {r.doc_id for r in index.reconcile_search_index(spark, root, wh=wh).collect()}
        return sent, added, top, kept

    sent, added, _, kept = run()
    assert len(sent) == collect.unseen_links(spark, root).count() and added > 0
    assert stores.live_landing(spark, root, wh).filter("file_name like '20260313%'").isEmpty()

    message = {"title": "A new title", "link": "https://news.example/one", "summary": "s", "published": "2026-03-14T10:00:00+09:00"}
    add(spark, root, "news_messages", msg_offset=10**9, broker_ts=NOW, value=json.dumps(message))
    add(spark, root, "feed_polls", poll_id=10**9, feed_id=1, fetched_at=NOW, http_status=200, xml=FEED)
    add(spark, root, "search_docs", doc_id="made-up-orphan", id=-5)
    add(spark, root, "search_docs", doc_id="made-up-document", id=spark.read.parquet(f"{root}/news_article.parquet").first().id)
    body = {"title": "t", "write_date": "2026-03-14T09:00:00+09:00", "link": "l", "keywords": json.dumps(["made-up-word"] * 500)}
    add(spark, root, "landing_files", file_name="20260314_late.json", modified_at=NOW, body=json.dumps(body))
    sent, added, top, now_kept = run()
    assert sent == ["https://news.example/new-link"] and added == 1 and "made-up-word" in top
    assert now_kept - kept >= {"made-up-document"} and "made-up-orphan" not in now_kept
    landed = stores.landing_files(spark, root, wh).filter("file_name = '20260314_A_new_title.json'")
    assert landed.count() == 1  # the loader's files are what the report reads
    assert stores.live_landing(spark, root, wh).filter("file_name = '20260314_late.json'").isEmpty()

    assert run() == ([], 0, top, now_kept)


def plain_models(spark, root):
    return Enricher(spark, root, category=lambda texts: ["경제"] * len(texts), keywords=lambda texts: [["a"]] * len(texts),
                    embedding=lambda texts: [[1.0] * vocab.EMBEDDING_DIM] * len(texts))


@pytest.mark.parametrize("after", ["stage", "insert", "index", "land"])
def test_stopped_load_is_finished_before_the_next(spark, root, tmp_path, monkeypatch, after):
    wh, models, step = f"{tmp_path}/warehouse", plain_models(spark, root), getattr(ingest.Loader, after)

    def stop(*args):
        step(*args)
        raise KeyboardInterrupt

    before = stores.articles(spark, root).count()
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(ingest.Loader, after, stop)
        ingest.ingest_news(spark, root, wh, models)
    message = {"title": "A new title", "link": "https://news.example/one", "summary": "s", "published": "2026-03-14T10:00:00+09:00"}
    add(spark, root, "news_messages", msg_offset=10**9, broker_ts=NOW, value=json.dumps(message))
    articles = ingest.ingest_news(spark, root, wh, models)
    new = [r.id for r in articles.join(stores.articles(spark, root).select("id"), "id", "left_anti").collect()]
    docs = [r.id for r in stores.search_index(spark, root, wh).filter(F.col("id").isin(new)).collect()]
    assert len(new) > 1 and articles.count() == before + len(new) and sorted(docs) == sorted(new)
    assert stores.landing_files(spark, root, wh).filter("file_name = '20260314_A_new_title.json'").count() == 1


def test_failed_index_write_stops_no_other_sink(spark, root, tmp_path, monkeypatch):
    wh = f"{tmp_path}/warehouse"

    def fail(*args):
        raise OSError("index is down")

    monkeypatch.setattr(ingest.Loader, "index", fail)
    audit = {(r.stage, r.outcome) for r in ingest.load_audit(spark, root, wh).collect()}
    assert {("store", "inserted"), ("index", "failed"), ("land", "written")} <= audit
    missing = index.missing_search_docs(spark, root, wh).count()
    assert missing > 0 and index.repair_search_index(spark, root, wh).count() == missing


def test_dates_end_where_they_end(spark):
    texts = spark.createDataFrame([("2026-03-14T10:00:00\n",), ("2026-03-14T10:00:00",)], "t string")
    assert [r[0] is None for r in texts.select(dates.parse_stored_iso(F.col("t"))).collect()] == [True, False]

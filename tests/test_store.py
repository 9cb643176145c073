from newsriver.operators import store
from newsriver.plans import index, ingest, stores


def test_orphans_one_way_with_null_ids(spark):
    ids = spark.createDataFrame([(1,), (2,)], "id bigint")
    docs = spark.createDataFrame([("a", 1), ("b", 1), ("c", 3), ("d", None)], "doc_id string, id bigint")
    assert sorted(r["doc_id"] for r in store.orphans(docs, ids).collect()) == ["c", "d"]


def test_reconcile_law(spark, odd_root, tmp_path):
    wh = str(tmp_path)
    docs = spark.read.parquet(f"{odd_root}/search_docs.parquet")
    kept = index.reconcile_search_index(spark, odd_root, wh=wh)
    orphans = index.orphan_search_docs(spark, odd_root)
    assert kept.count() + orphans.count() == docs.count()
    assert kept.join(orphans, "doc_id").count() == 0
    assert stores.search_index(spark, odd_root, wh).count() == kept.count()
    assert index.reconcile_search_index(spark, odd_root, wh=wh).count() == kept.count()


def test_repair_fills_every_gap(spark, odd_root, tmp_path):
    wh = str(tmp_path)
    missing = index.missing_search_docs(spark, odd_root, wh)
    repaired = index.repair_search_index(spark, odd_root, wh)
    assert sorted(r["id"] for r in repaired.collect()) == sorted(r["id"] for r in missing.collect())
    existing = spark.read.parquet(f"{odd_root}/search_docs.parquet").select("doc_id")
    assert repaired.join(existing, "doc_id").count() == 0
    assert all(len(r["doc_id"]) == 20 for r in repaired.collect())
    assert index.missing_search_docs(spark, odd_root, wh).isEmpty()
    assert index.repair_search_index(spark, odd_root, wh).isEmpty()


def test_insert_laws(spark, odd_root):
    inserted = ingest.insert_new_articles(spark, odd_root).toPandas()
    store_df = spark.read.parquet(f"{odd_root}/news_article.parquet").toPandas()
    assert inserted.url.is_unique
    assert not set(inserted.url) & set(store_df.url)
    arrival = spark.read.parquet(f"{odd_root}/news_messages.parquet").toPandas().sort_values(["broker_ts", "msg_offset"]).msg_offset.tolist()
    by_arrival = sorted(inserted.itertuples(), key=lambda r: arrival.index(r.msg_offset))
    assert [r.id for r in by_arrival] == list(range(int(store_df.id.max()) + 1, int(store_df.id.max()) + 1 + len(inserted)))


def test_load_audit_laws(spark, odd_root):
    a = {(r["stage"], r["outcome"]): r["rows"] for r in ingest.load_audit(spark, odd_root).collect()}
    ok = a.get(("parse", "ok"), 0)
    assert ok == sum(a.get(("store", o), 0) for o in ("inserted", "duplicate", "rejected"))
    assert ok == a.get(("land", "written"), 0) + a.get(("land", "name_taken"), 0)
    assert a.get(("index", "written"), 0) == a.get(("store", "inserted"), 0)

"""The mirrored index and keyword reports by period. Changed rows and failures are made up for the tests."""

import os
from collections import Counter
from datetime import timedelta

import pytest

from newsriver.operators import store
from newsriver.plans import index, report, stores, summaries


@pytest.fixture(params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def disagreement(spark, root, wh):
    docs, articles = stores.search_index(spark, root, wh), stores.articles(spark, root, wh)
    return [check.count() for check in (store.orphans(docs, articles), store.missing(articles, docs), store.duplicates(docs), store.drift(docs, articles))]


def test_mirror_brings_agreement(spark, root, tmp_path):
    wh = str(tmp_path)
    docs = spark.read.parquet(f"{root}/search_docs.parquet").select("doc_id", "id").collect()
    ids = {r.id for r in spark.read.parquet(f"{root}/news_article.parquet").select("id").collect()}
    first = {}
    for d in docs:
        if d.id in ids:
            first[d.id] = min(d.doc_id, first.get(d.id, d.doc_id))
    drifted = {r.doc_id for r in index.search_doc_drift(spark, root).collect()}
    want = {("delete", d.doc_id, d.id) for d in docs if first.get(d.id) != d.doc_id}
    want |= {("update", doc, i) for i, doc in first.items() if doc in drifted} | {("add", None, i) for i in ids - {*first}}
    got = [tuple(r) for r in index.mirror_search_index(spark, root, wh=wh).collect()]
    assert set(got) == want and len(got) == len(want)
    assert disagreement(spark, root, wh) == [0, 0, 0, 0]
    assert index.mirror_search_index(spark, root, wh=wh).isEmpty()


def test_failed_changes_are_made_by_the_next_run(spark, odd_root, tmp_path):
    wh, server = str(tmp_path / "warehouse"), tmp_path / "server"
    server.mkdir()

    def send(changes, broken=("a", "b", "c", "d", "e", "1", "2", "3")):
        for change in changes:
            if not change["doc_id"].startswith(broken):
                (server / f"{change['action']}-{change['doc_id']}").touch()
        return ["made-up failure" if change["doc_id"].startswith(broken) else None for change in changes]

    first = index.mirror_search_index(spark, odd_root, wh=wh, send=send).count()
    arrived = len(list(server.iterdir()))
    assert 0 < arrived < first
    left = index.mirror_search_index(spark, odd_root, wh=wh, send=lambda changes: send(changes, ("no such",))).count()
    assert arrived + left == first == len(list(server.iterdir()))
    assert disagreement(spark, odd_root, wh) == [0, 0, 0, 0]


def test_empty_store_is_refused(spark, odd_root, tmp_path):
    for name in ("search_docs", "news_article"):
        df = spark.read.parquet(f"{odd_root}/{name}.parquet")
        df.limit(0 if name == "news_article" else 10**6).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(RuntimeError):
        index.mirror_search_index(spark, str(tmp_path))
    assert {r.action for r in index.mirror_search_index(spark, str(tmp_path), allow_empty_store=True).collect()} == {"delete"}


def test_period_reports_stay_within_their_error(spark, root, tmp_path, monkeypatch):
    true = {}
    for r in report.landed_records(spark, root).collect():
        for period, first in (("week", r.day - timedelta(days=r.day.weekday())), ("month", r.day.replace(day=1))):
            true.setdefault((period, first), Counter()).update(r.keyword_list or [])
    true = {key: counts for key, counts in true.items() if counts}
    rows = summaries.keyword_period_reports(spark, root, str(tmp_path)).collect()
    assert {(r.period, r.first_day) for r in rows} == {*true}
    for key, counts in true.items():
        n, got = sum(counts.values()), {r.keyword: r for r in rows if (r.period, r.first_day) == key}
        tenth = sorted(counts.values(), reverse=True)[9] if len(counts) > 9 else 0
        assert all(abs(r.approx_count - counts[k]) <= 0.002 * n and r.occurrences == n for k, r in got.items())
        assert all(abs(r.distinct_keywords - len(counts)) <= 0.1 * len(counts) for r in got.values())
        assert {k for k, c in counts.items() if c > tenth + 0.004 * n} <= {*got} and all(counts[k] >= tenth - 0.004 * n for k in got)
    monkeypatch.setattr(summaries, "keyword_occurrences", None)  # nothing is summarised twice
    assert sorted(summaries.keyword_period_reports(spark, root, str(tmp_path)).collect()) == sorted(rows)

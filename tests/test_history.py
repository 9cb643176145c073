"""Queries on edits, polls, replies and late files against a plain Python reading of the same tables."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from newsriver.functions.text import normalize_category
from newsriver.plans import collect, enrich, report, similarity, topic, trends
from newsriver.sources.feeds import parse_feed


@pytest.fixture(params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_article_versions(spark, root):
    want, last = [], {}
    sent = topic.clean_messages(spark, root).collect()
    for m in sorted(sent, key=lambda m: (m.broker_ts, m.msg_offset)):
        texts = (m.title, m.writer, m.content)
        before = last.get(m.url)
        if before and tuple(before[2:5]) == texts:
            before[7] += 1
            continue
        if before:
            before[6] = m.broker_ts
        last[m.url] = [m.url, before[1] + 1 if before else 1, *texts, m.broker_ts, None, 1]
        want.append(last[m.url])
    got = rows(topic.article_versions(spark, root))
    assert sorted(got) == sorted(map(tuple, want))
    assert sum(r[7] for r in got) == len(sent)


def test_feed_coverage_gaps(spark, root):
    polls = spark.read.parquet(f"{root}/feed_polls.parquet").collect()
    seen, usable, want = defaultdict(set), {}, set()
    for p in sorted(polls, key=lambda p: (p.fetched_at, p.poll_id)):
        parsed, entries = parse_feed(p.xml)
        if p.http_status and 200 <= p.http_status < 300 and parsed and entries:
            if p.feed_id in usable and max(entries)[2] not in seen[p.feed_id]:
                before = usable[p.feed_id]
                want.add((p.feed_id, p.poll_id, before.poll_id, before.fetched_at, p.fetched_at))
            usable[p.feed_id] = p
        seen[p.feed_id] |= {e[2] for e in entries}
    got = rows(collect.feed_coverage_gaps(spark, root))
    assert set(got) == want and len(got) == len(want)


def test_enrich_from_replies(spark, root):
    replies = spark.read.parquet(f"{root}/model_replies.parquet")
    replies = replies.withColumn("category", normalize_category(replies["reply"])).collect()
    first = {}
    for r in sorted(replies, key=lambda r: (r.replied_at, r.reply_id)):
        if r.reply is not None:
            first.setdefault((r.msg_offset, r.step), r)
    want = {}
    for m in topic.parse_messages(spark, root).filter("parse_ok").collect():
        c, k = first.get((m.msg_offset, "category")), first.get((m.msg_offset, "keywords"))
        want[m.msg_offset] = (c.category if c else "미분류", k.reply.strip().split(",") if k else [], c is None, k is None)
    got = rows(enrich.enrich_from_replies(spark, root))
    assert {r[0]: r[1:] for r in got} == want and len(got) == len(want)


def test_report_corrections_and_reply_drift(spark, root):
    early, late, lists = defaultdict(Counter), defaultdict(Counter), defaultdict(list)
    for r in report.landed_records(spark, root).toLocalIterator():
        if r.keyword_list is None:
            continue
        lists[r.day].append((any(k[:1].isspace() for k in r.keyword_list), "" in r.keyword_list))
        late[r.day].update(r.keyword_list)
        if r.modified_at.astimezone() < pd.Timestamp(r.day + timedelta(days=1)).tz_localize("Asia/Seoul") + timedelta(hours=1):
            early[r.day].update(r.keyword_list)
    want = set()
    for day in late:
        ranks = [{k: n for n, (k, _) in enumerate(sorted(c[day].items(), key=lambda x: (-x[1], x[0]))[:10], 1)} for c in (early, late)]
        for k in {*ranks[0], *ranks[1]}:
            row = (ranks[0].get(k), early[day][k], ranks[1].get(k), late[day][k])
            if row[:2] != row[2:]:
                want.add((day, k, *row))
    got = rows(trends.report_corrections(spark, root))
    assert set(got) == want and len(got) == len(want)
    drift = {r[0]: r[1:5] for r in rows(trends.keyword_reply_drift(spark, root))}
    assert drift == {d: (len(x), sum(a for a, _ in x), sum(b for _, b in x), sum(a or b for a, b in x)) for d, x in lists.items()}


def test_related_articles(spark, root):
    a = pd.read_parquet(f"{root}/news_article.parquet", columns=["id", "category", "embedding"])
    v = np.stack(a["embedding"]).astype(float)
    v /= np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-300)
    sims, ids = np.round(v @ v.T, 6), a["id"].to_numpy()
    want = {}
    for i, category in enumerate(a["category"]):
        others = [j for j in range(len(a)) if j != i and a["category"][j] == category and v[i].any() and v[j].any()]
        for rank, j in enumerate(sorted(others, key=lambda j: (-sims[i, j], ids[j]))[:5], 1):
            want[int(ids[i]), rank] = (category, int(ids[j]), sims[i, j])
    got = {(r.id, r.rank): (r.category, r.other_id, r.similarity) for r in similarity.related_articles_by_category(spark, root).collect()}
    assert {k: x[:2] for k, x in got.items()} == {k: x[:2] for k, x in want.items()}


def test_clustered_search_finds_most_neighbours(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    exact = {(r.id, r.other_id) for r in similarity.related_articles(spark, root).collect()}
    found = similarity.approx_related_articles(spark, root).collect()
    assert len({(r.id, r.other_id) for r in found} & exact) >= 0.9 * len(exact)
    assert {r.id for r in found} == {i for i, _ in exact}


def test_a_new_last_item_ends_a_gap(spark, tmp_path):
    """The feed documents are made up for the test."""
    def poll(n, links, status=200, end="</channel></rss>"):
        items = "".join(f"<item><title>t</title><link>{x}</link></item>" for x in links)
        return n, 1, pd.Timestamp(2026, 3, n).to_pydatetime(), status, f"<rss><channel>{items}{end}"

    polls = [poll(1, "pcba"), poll(2, "pedc"), poll(3, "phgf"), poll(4, "pkji", 503), poll(5, "pmli"), poll(6, "zyx", end=""), poll(7, "zyx"),
             poll(8, ""), poll(9, "wvu")]
    spark.createDataFrame(polls, "poll_id long, feed_id long, fetched_at timestamp, http_status int, xml string").write.parquet(
        f"{tmp_path}/feed_polls.parquet")
    got = {r.poll_id: r.previous_poll_id for r in collect.feed_coverage_gaps(spark, str(tmp_path)).collect()}
    assert got == {3: 2, 9: 7}

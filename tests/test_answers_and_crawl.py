"""Stored model answers, crawling and tracing against plain Python. Models, fetchers and their texts are made up for the tests."""

import os
import time
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from newsriver import vocab
from newsriver.functions.text import normalize_category
from newsriver.operators.fetch import fetch_pages
from newsriver.plans import answers, collect, topic, trace


@pytest.fixture(params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def by_key(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): tuple(r) for r in rows}
    assert len(found) == len(rows)
    return found


def test_each_text_is_asked_about_once(spark, tmp_path):
    asked = tmp_path / "asked"
    asked.mkdir()

    def note(step, texts):
        for n, text in enumerate(texts):
            Path(asked, f"{step}-{text}-{time.time_ns()}-{n}").touch()

    def category(texts):
        note("category", texts)
        return ["경제"] * len(texts)

    def keywords(texts):
        note("keywords", texts)
        return [None if text == "bad" else [text] for text in texts]

    def embedding(texts):
        note("embedding", texts)
        return [[1.0] * vocab.EMBEDDING_DIM] * len(texts)

    def run(*texts):
        enricher = answers.StoredEnricher(spark, str(tmp_path), category, keywords, embedding)
        inputs = spark.createDataFrame(list(enumerate(texts)), "msg_offset long, model_input string").repartition(3)
        return {r.msg_offset: (r.category, r.keywords, r.keywords_failed, r.embedding_failed) for r in enricher.apply(inputs).collect()}

    assert run("a", "b", "a", "bad") == {n: ("경제", [t] if t != "bad" else [], t == "bad", False) for n, t in enumerate(["a", "b", "a", "bad"])}
    assert len(run("b", "c", "bad", "a")) == 4
    calls = Counter(tuple(name.name.split("-")[:2]) for name in asked.iterdir())
    assert {text: calls["category", text] for text in ("a", "b", "c", "bad")} == {"a": 1, "b": 1, "c": 1, "bad": 1}
    assert calls["keywords", "a"] == calls["keywords", "b"] == 1 and calls["keywords", "bad"] > 1


def test_reuse_model_answers(spark, root, tmp_path):
    content = {m.msg_offset: m.content for m in topic.clean_messages(spark, root).collect()}
    replies = spark.read.parquet(f"{root}/model_replies.parquet")
    replies = replies.withColumn("category", normalize_category(replies["reply"])).collect()
    want = {t: [min(o for o, c in content.items() if c == t), n, None, None, 0, 0] for t, n in Counter(content.values()).items()}
    answered = set()
    for r in sorted(replies, key=lambda r: (r.replied_at, r.reply_id)):
        text = content.get(r.msg_offset)
        if r.msg_offset not in content or r.step not in ("category", "keywords"):
            continue
        want[text][4] += 1
        want[text][5] += (text, r.step) in answered
        if r.reply is not None and (text, r.step) not in answered:
            answered.add((text, r.step))
            want[text][2 if r.step == "category" else 3] = r.category if r.step == "category" else r.reply.strip().split(",")
    for _ in range(2):
        got = by_key(answers.reuse_model_answers(spark, root, str(tmp_path)), "first_offset")
        assert got == {(w[0],): tuple(w) for w in want.values()}


def test_crawl_new_links(spark, root, tmp_path):
    recorded = defaultdict(list)
    bodies = {r.fetch_id: r.body for r in collect.article_bodies(spark, root).collect()}
    for f in sorted(spark.read.parquet(f"{root}/page_fetches.parquet").collect(), key=lambda f: (f.fetched_at, f.fetch_id)):
        recorded[f.url].append((f.http_status, bodies[f.fetch_id] or ""))
    want = {}
    for (link,) in collect.unseen_links(spark, root).select("link").collect():
        for n, (status, body) in enumerate((recorded[link] + [(None, "")] * 3)[:3], 1):
            if status and 200 <= status < 300:
                break
        good = bool(status and 200 <= status < 300)
        want[(link,)] = (link, n, status, not good, body if good else "")
    assert by_key(collect.crawl_new_links(spark, root, str(tmp_path)), "link") == want
    assert collect.crawl_new_links(spark, root, str(tmp_path)).isEmpty()


def test_fetch_pauses_and_keeps_failures(spark):
    def fetch(link, attempt, given):
        if "broken" in link:
            raise OSError("made-up failure")
        return (200, str(time.time())) if attempt == 2 else (503, None)

    links = ["https://a.example/1", "https://A.example:80/2", "https://b.example/broken", "no link"]
    pages = {r.link: r for r in fetch_pages(spark.createDataFrame([(x,) for x in links], "link string"), fetch, pause=0.2).collect()}
    assert (pages[links[2]].failed, pages[links[2]].attempts, pages[links[2]].error) == (True, 3, "OSError: made-up failure")
    assert all((pages[x].http_status, pages[x].attempts) == (200, 2) for x in (*links[:2], links[3]))
    assert abs(float(pages[links[0]].html) - float(pages[links[1]].html)) >= 0.4


def test_trace_articles(spark, root):
    def first(rows, key, value):
        found = {}
        for r in rows:
            found[r[key]] = min(r[value], found.get(r[key], r[value]))
        return found

    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    polled = {p.poll_id: p.fetched_at for p in read("feed_polls").collect()}
    listed = first([{"link": e.link, "at": polled[e.poll_id]} for e in collect.feed_entries(spark, root).collect()], "link", "at")
    crawled = first(read("page_fetches").filter("http_status between 200 and 299").collect(), "url", "fetched_at")
    sent = first(topic.clean_messages(spark, root).collect(), "url", "broker_ts")
    from newsriver.plans.report import scan_landing_files

    landed = first(scan_landing_files(spark, root).filter("parse_ok and link is not null").collect(), "link", "modified_at")
    stored = first(read("news_article").select("id", "url").collect(), "url", "id")
    documents = Counter(r.id for r in read("search_docs").select("id").collect())
    want = {}
    for link in {*listed, *sent, *landed, *stored}:
        n = documents[stored[link]] if link in stored else 0
        stages = (listed.get(link), crawled.get(link), sent.get(link), landed.get(link), stored.get(link))
        names = ["feed", "page", "message", "landing", "store"]
        want[(link,)] = (link, *stages, n, [name for name, x in zip(names, stages) if x is None] + ["index"] * (n == 0))
    assert by_key(trace.trace_articles(spark, root), "link") == want


def test_url_outcomes(spark, root):
    want = {}
    for r in sorted(spark.read.parquet(f"{root}/page_reviews.parquet").collect(), key=lambda r: (r.reviewed_at, r.review_id)):
        verdict = (r.verdict or "").strip().lower()
        if verdict in ("good", "bad"):
            _, _, good, bad = want.get((r.url,), (0, 0, 0, 0))
            want[(r.url,)] = (r.url, verdict == "good", good + (verdict == "good"), bad + (verdict == "bad"))
    assert by_key(trace.url_outcomes(spark, root), "url") == want

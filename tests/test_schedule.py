"""The daily schedule against a plain loop over its days."""

import os
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from newsriver import vocab
from newsriver.operators import messages as msg
from newsriver.plans import enrich, schedule, stores, topic

SEOUL = timezone(timedelta(hours=9))


def day_by_day(spark, root, start, end):
    """(report_date, covered_date, rank, keyword, count) of one run after the other, and what they landed and stored."""
    keywords = {r.msg_offset: r.keywords for r in enrich.enrich_from_replies(spark, root).collect()}
    dated = msg.cleaned(spark.read.parquet(f"{root}/news_messages.parquet"))
    names = {r.msg_offset: r.file_name for r in topic.landing_file_names(spark, root).collect()}
    waiting = sorted(dated.collect(), key=lambda r: (r.broker_ts, r.msg_offset))
    landed, urls, rows, day = {}, set(), [], start
    while day <= end:
        now = datetime(day.year, day.month, day.day, 1, tzinfo=SEOUL)
        while waiting and waiting[0].broker_ts.astimezone(SEOUL) < now:
            m = waiting.pop(0)
            landed.setdefault(names[m.msg_offset], (m.write_date.astimezone(SEOUL).date(), keywords[m.msg_offset]))
            if len(m.title) <= 200 and len(m.url) <= 200 and len(m.writer) <= 255:
                urls.add(m.url)
        counts = Counter(k for d, ks in landed.values() if d == day - timedelta(days=1) for k in ks)
        top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
        rows += [(day, day - timedelta(days=1), n, k, c) for n, (k, c) in enumerate(top, 1)]
        day += timedelta(days=1)
    return rows, set(landed), urls


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_replay_equals_one_run_after_the_other(spark, data_dir, tmp_path, folder):
    root, wh = os.path.join(data_dir, folder), f"{tmp_path}/warehouse"
    want, names, urls = day_by_day(spark, root, date(2026, 3, 3), date(2026, 3, 31))

    def ones(texts):
        return [[1.0] * vocab.EMBEDDING_DIM] * len(texts)

    def replay(start, end):
        return sorted(tuple(r) for r in schedule.replay_daily_schedule(spark, root, start, end, wh, ones).collect())

    assert replay("2026-03-03", "2026-03-12") + replay("2026-03-13", "2026-03-31") == want and want
    assert replay("2026-03-03", "2026-03-31") == want
    files = [r.file_name for r in stores.landing_files(spark, None, wh).collect()]
    assert sorted(files) == sorted(names)
    articles = {r.id: r.url for r in stores.articles(spark, None, wh).select("id", "url").collect()}
    assert sorted(articles.values()) == sorted(urls)
    assert sorted(r.id for r in stores.search_index(spark, None, wh).select("id").collect()) == sorted(articles)


def test_a_failed_step_stops_no_other(spark, odd_root, monkeypatch):
    def fail(*args):
        raise OSError("made-up failure")

    monkeypatch.setattr(schedule.ingest, "ingest_news", fail)
    monkeypatch.setattr(schedule.index, "reconcile_search_index", fail)
    assert schedule.daily_run(spark, odd_root, "2026-03-15").count() > 0

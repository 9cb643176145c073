"""Streams that are restarted after each part of their input, against the batch jobs and plain Python."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from newsriver.operators import collect as co
from newsriver.plans import collect
from newsriver.streaming import collect as stream
from newsriver.streaming import listings


@pytest.fixture(params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def run_in_parts(spark, root, tmp_path, start):
    """Polls arrive in three parts by time, cut at different moments."""
    polls = spark.read.parquet(f"{root}/feed_polls.parquet")
    day = F.date_diff(F.to_date("fetched_at"), F.lit("2026-03-02").cast("date"))
    for part in (day < 5, (day >= 5) & (day < 17), day >= 17):
        polls.filter(part).write.mode("append").parquet(f"{tmp_path}/polls")
        start(spark.readStream.schema(polls.schema).parquet(f"{tmp_path}/polls")).awaitTermination()


def test_collect_stream_equals_the_batch_job(spark, root, tmp_path):
    contents = co.fetched_contents(spark.read.parquet(f"{root}/page_fetches.parquet")).cache()
    run_in_parts(spark, root, tmp_path, lambda polls: stream.start(polls, contents, f"{tmp_path}/topic", f"{tmp_path}/checkpoint"))
    columns = ["link", "title", "summary", "published", "author", "content"]
    got = spark.read.parquet(f"{tmp_path}/topic").select(columns).collect()
    want = collect.collect_news(spark, root).select(columns).collect()
    assert sorted(got, key=str) == sorted(want, key=str) and len(want) == len({r.link for r in want}) > 0


@pytest.mark.parametrize("gap", [48, 2])
def test_listing_periods(spark, root, tmp_path, gap):
    polled = {p.poll_id: p.fetched_at for p in spark.read.parquet(f"{root}/feed_polls.parquet").select("poll_id", "fetched_at").collect()}
    want = {}
    for at, poll, _, link, title in sorted((polled[e.poll_id], e.poll_id, e.position, e.link, e.title) for e in collect.feed_entries(spark, root).collect()):
        periods = want.setdefault(link, [])
        if not periods or at - periods[-1][1] > timedelta(hours=gap):
            periods.append([at, at, set(), title])
        periods[-1][1] = at
        periods[-1][2].add(poll)
    run_in_parts(spark, root, tmp_path, lambda polls: listings.start(polls, f"{tmp_path}/periods", f"{tmp_path}/checkpoint", f"{gap} hours"))
    got = sorted(tuple(r) for r in listings.listing_periods(spark, f"{tmp_path}/periods").collect())
    assert got == sorted((link, a, b, len(polls), title) for link, periods in want.items() for a, b, polls, title in periods)

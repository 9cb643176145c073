"""Collect job: feed polls and crawled pages become one published message per new link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.functions import dates, text
from newsriver.operators import collect as co
from newsriver.operators.fetch import Fetch, fetch_pages
from newsriver.operators.sequence import number_rows, with_previous
from newsriver.session import read_table, warehouse
from newsriver.sinks import tables
from newsriver.sources.pages import extract_body

MESSAGE_COLUMNS = ["seq", "link", "title", "summary", "published", "author", "content", "value"]


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_polls")


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return co.entries(co.decoded_polls(_polls(spark, root)))


def feed_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of every received feed document that has a link."""
    return _entries(spark, root).select("poll_id", "position", "title", "link", "summary", "author", "published")


def unseen_links(spark: SparkSession, root: str) -> DataFrame:
    """The first sighting of each feed link across all polls."""
    return co.first_sightings(_entries(spark, root)).select(
        "link", "poll_id", "position", "title", "summary", "author", "published")


def seen_link_growth(spark: SparkSession, root: str) -> DataFrame:
    """Links first seen in each poll and the running number of distinct links."""
    return co.seen_growth(_polls(spark, root), co.first_sightings(_entries(spark, root)))


def feed_poll_health(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and Seoul day: polls, failures, unparsed documents, items, new links."""
    d = co.decoded_polls(_polls(spark, root)).withColumn("day", dates.local_date(F.col("fetched_at")))
    ok = F.col("http_status").between(200, 299)
    per_poll = d.select("poll_id", "feed_id", "day",
                        (F.col("http_status").isNull() | ~ok).alias("failed"),
                        (F.coalesce(ok, F.lit(False)) & ~F.coalesce(F.col("parsed"), F.lit(False))).alias("unparsed"),
                        F.size("entries").alias("items"))
    firsts = co.first_sightings(co.entries(co.decoded_polls(_polls(spark, root))))
    new = firsts.groupBy("poll_id").agg(F.count(F.lit(1)).alias("new_links"))
    j = per_poll.join(new, "poll_id", "left")
    return j.groupBy("feed_id", "day").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if("failed").alias("failed"),
        F.count_if("unparsed").alias("unparsed"), F.sum(F.greatest("items", F.lit(0))).cast("bigint").alias("items"),
        F.coalesce(F.sum("new_links"), F.lit(0)).cast("bigint").alias("new_links"))


def feed_discovery_lag(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of publication-to-sighting delay per feed."""
    f = co.first_sightings(_entries(spark, root))
    pub = dates.parse_stored_iso(F.col("published"))
    lag = (F.unix_micros("fetched_at") - F.unix_micros(pub)) / F.lit(1e6)
    f = f.select("feed_id", lag.cast("double").alias("lag_s")).filter(F.col("lag_s").isNotNull())
    q = F.percentile_approx("lag_s", [0.5, 0.95], accuracy)
    return f.groupBy("feed_id").agg(F.count(F.lit(1)).alias("entries"), q.alias("q")) \
        .select("feed_id", "entries", F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p95_lag_s"))


def feed_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches between two polls in which a feed may have published items that no poll saw.

    A document lists the newest items only. If even its last one is new, older ones may have
    dropped off since the poll before. Failed and cut-off polls end no gap, but what they list is seen.
    """
    decoded = co.decoded_polls(_polls(spark, root))
    last = F.array_max(F.transform("entries", lambda e: F.struct(e["position"], e["link"])))["link"]
    usable = decoded.filter(F.col("http_status").between(200, 299) & F.col("parsed") & (F.size("entries") > 0))
    usable = with_previous(usable.select("feed_id", "poll_id", "fetched_at", last.alias("link")), "feed_id", ["fetched_at", "poll_id"],
                           "poll_id", "fetched_at")
    seen = co.entries(decoded).groupBy("feed_id", "link").agg(F.min(F.struct("fetched_at", "poll_id"))["poll_id"].alias("first_poll"))
    return (usable.filter("previous is not null").join(seen, ["feed_id", "link"]).filter("first_poll = poll_id")
            .select("feed_id", "poll_id", F.col("previous.poll_id").alias("previous_poll_id"),
                    F.col("previous.fetched_at").alias("gap_start"), F.col("fetched_at").alias("gap_end")))


def article_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Body text of each fetched page by the paragraph rule."""
    f = read_table(spark, root, "page_fetches")
    b = f.select("fetch_id", "url", extract_body(F.col("html")).alias("b"))
    return b.select("fetch_id", "url", F.col("b.body").alias("body"), F.col("b.paragraphs").alias("paragraphs"))


def fetched_contents(spark: SparkSession, root: str) -> DataFrame:
    """The body the collector publishes for each crawled URL ("" when every fetch failed)."""
    return co.fetched_contents(read_table(spark, root, "page_fetches"))


def crawl_links(spark: SparkSession, links: DataFrame, fetch: Fetch, wh: str, pause: float = 1.0, context: str | None = None) -> DataFrame:
    """Fetch the pages of links that no earlier run has requested; returns what this run did.

    (link, attempts, http_status, failed, error, content) is stored for every link, failed ones included.
    """
    before = tables.read_units(spark, f"{wh}/crawled", "run")
    if before is not None:
        links = links.join(before.select("link"), "link", "left_anti")
    pages = fetch_pages(links, fetch, pause, context=context).withColumn("content", F.coalesce(extract_body(F.col("html"))["body"], F.lit("")))
    return tables.commit_once(pages.drop("html"), tables.next_unit(spark, f"{wh}/crawled"))


def crawl_new_links(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Crawl every link that the feeds newly list, with the recorded fetches as the web.

    The n-th request for a link gets its n-th recorded answer, and none once they are used up.
    """
    answers = (read_table(spark, root, "page_fetches").groupBy("url")
               .agg(F.slice(F.array_sort(F.collect_list(F.struct("fetched_at", "fetch_id"))), 1, 3).alias("first")))
    places = answers.select("url", F.posexplode("first").alias("n", "f")).select("url", "n", F.col("f.fetch_id").alias("fetch_id"))
    pages = read_table(spark, root, "page_fetches").select("fetch_id", "http_status", "html").join(places, "fetch_id")
    recorded = pages.groupBy(F.col("url").alias("link")).agg(F.array_sort(F.collect_list(F.struct("n", "http_status", "html"))).alias("recorded"))
    links = co.first_sightings(_entries(spark, root)).select("link").join(recorded, "link", "left")

    def replay(link: str, attempt: int, recorded: list[dict] | None) -> tuple[int | None, str | None] | None:
        given = (recorded or [])[attempt - 1 : attempt]
        return (given[0]["http_status"], given[0]["html"]) if given else None

    crawled = crawl_links(spark, links, replay, warehouse(spark, wh), pause=0, context="recorded")
    return crawled.select("link", "attempts", "http_status", "failed", "content")


def new_messages(firsts: DataFrame, contents: DataFrame) -> DataFrame:
    """Messages for first-sighted links, with the crawled body ("" when never fetched)."""
    c = contents.select(F.col("url").alias("link"), F.col("content"))
    j = firsts.join(c, "link", "left").withColumn("content", F.coalesce("content", F.lit("")))
    return co.message_value(j)


def _collect(spark: SparkSession, root: str, wh: str) -> str:
    """Publish the links first seen in polls after the last run; returns the committed unit."""
    unit = tables.next_unit(spark, f"{wh}/topic")
    polls = _polls(spark, root)
    log = tables.read_units(spark, f"{wh}/poll_log", "run")
    sent = tables.read_units(spark, f"{wh}/topic", "run")
    if log is not None:
        polls = polls.join(log.select("poll_id"), "poll_id", "left_anti")
    decoded = co.decoded_polls(polls)
    firsts = co.first_sightings(co.entries(decoded))
    before = 0
    if sent is not None:
        firsts = firsts.join(sent.select("link"), "link", "left_anti")
        before = sent.agg(F.max("seq")).first()[0] or 0
    msgs = new_messages(firsts, fetched_contents(spark, root))
    msgs = number_rows(msgs, [F.col(c) for c in co.SIGHTING] + [F.col("link")], start=before + 1, col="seq")
    tables.commit_once(msgs.select(*MESSAGE_COLUMNS, "fetched_at"), unit)
    ok = F.coalesce(F.col("http_status").between(200, 299), F.lit(False)) & F.coalesce("parsed", F.lit(False))
    tables.commit_once(decoded.select("poll_id", "feed_id", "fetched_at", "http_status", ok.alias("ok")),
                       tables.next_unit(spark, f"{wh}/poll_log"))
    return unit


def collect_news(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Batch collect job; returns the messages that this run published.

    Parses the polls that no earlier run has read, keeps links not published before, attaches
    crawled bodies, numbers the messages in first-sighting order, and commits the messages (the
    topic sink), then a log of the polls. After a failure in between, the next run reads the
    same polls again and publishes none of their links twice.
    """
    return spark.read.parquet(_collect(spark, root, warehouse(spark, wh))).select(*MESSAGE_COLUMNS)


def raw_snapshots(spark: SparkSession, root: str, wh: str | None = None) -> DataFrame:
    """Collect, and copy each new message to the raw zone under ``yyyyMMdd_HHmmss_<slug>.json``
    (Seoul time of its first-sighting poll); a repeated name keeps the latest message.
    Written as JSON records partitioned by Seoul day."""
    wh = warehouse(spark, wh)
    unit = _collect(spark, root, wh)
    m = spark.read.parquet(unit)
    wall = dates.local_wall(F.col("fetched_at"))
    name = F.concat(F.date_format(wall, "yyyyMMdd_HHmmss"), F.lit("_"),
                    text.slug(F.col("title"), 30, spaces_to_underscore=False), F.lit(".json"))
    named = m.withColumn("file_name", name).withColumn("day", F.to_date(wall))
    win = named.groupBy("file_name").agg(F.max_by(F.struct("link", "title", "seq", "summary", "published",
                                                            "author", "content", "day"), "seq").alias("w"))
    out = tables.commit_once(win.select("file_name", "w.*"), unit.replace("/topic/", "/raw_zone/"), partition_by=["day"], fmt="json")
    return out.select("file_name", "link", "title", F.col("seq").cast("bigint"))

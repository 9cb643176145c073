"""Where articles and pages stand: each article's way from feed to index, and reviewers' verdicts on pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsriver.functions import text
from newsriver.operators import collect as co
from newsriver.operators import messages as msg
from newsriver.session import read_table
from newsriver.sources.landing import decode_files


def trace_articles(spark: SparkSession, root: str) -> DataFrame:
    """When each link was first listed, crawled, sent and landed, its article and documents, and the stages that lack it."""
    polls = co.entries(co.decoded_polls(read_table(spark, root, "feed_polls")))
    sent = msg.parse(read_table(spark, root, "news_messages")).filter("parse_ok")
    landed = decode_files(read_table(spark, root, "landing_files"), embedding=False).filter("parse_ok and link is not null")
    stages = {"listed_at": (polls, "link", "fetched_at"), "sent_at": (sent, "link", "broker_ts"), "landed_at": (landed, "link", "modified_at"),
              "id": (read_table(spark, root, "news_article"), "url", "id")}
    kinds = {name: "bigint" if name == "id" else "timestamp" for name in stages}
    parts = [rows.select(F.col(link).alias("link"), *[(F.col(value) if name == stage else F.lit(None)).cast(kinds[name]).alias(name) for name in stages])
             for stage, (rows, link, value) in stages.items()]
    links = parts[0]
    for part in parts[1:]:
        links = links.unionByName(part)
    links = links.groupBy("link").agg(*[F.min(name).alias(name) for name in stages])  # pre-aggregated, so a hot link is one row a task
    crawled = (read_table(spark, root, "page_fetches").filter(F.col("http_status").between(200, 299)).groupBy(F.col("url").alias("link"))
               .agg(F.min("fetched_at").alias("crawled_at")))
    documents = read_table(spark, root, "search_docs").groupBy("id").agg(F.count("*").alias("documents"))
    rows = links.join(crawled, "link", "left").join(documents, "id", "left").withColumn("documents", F.coalesce("documents", F.lit(0)).cast("bigint"))
    lacks = {"feed": F.col("listed_at").isNull(), "page": F.col("crawled_at").isNull(), "message": F.col("sent_at").isNull(),
             "landing": F.col("landed_at").isNull(), "store": F.col("id").isNull(), "index": F.col("documents") == 0}
    missing = F.filter(F.array(*[F.when(lack, F.lit(name)) for name, lack in lacks.items()]), lambda name: name.isNotNull())
    return rows.select("link", "listed_at", "crawled_at", "sent_at", "landed_at", "id", "documents", missing.alias("missing"))


def url_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each reviewed page was good, by its latest clear verdict, and its numbers of good and bad reviews."""
    verdict = F.lower(text.ustrip(F.col("verdict")))
    clear = read_table(spark, root, "page_reviews").withColumn("good", F.when(verdict == "good", True).when(verdict == "bad", False)).filter("good is not null")
    return clear.groupBy("url").agg(F.max_by("good", F.struct("reviewed_at", "review_id")).alias("good"),
                                    F.count_if("good").alias("good_reviews"), F.count_if(~F.col("good")).alias("bad_reviews"))

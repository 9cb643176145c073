"""URL filter: explicit rules first, then the reputation of the host.

Pages with a known outcome (good or bad) tell about their host. A host with few of them is
judged mostly by its registered domain, that by its suffix, and that by all pages: each level
is the beta prior of the next, and its strength is estimated from how much the levels below
it differ. A host is blocked when even the upper bound of its share of good pages is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsriver.session import checkpoint_root

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hosts up to this number are broadcast, at about a hundred bytes each.
BROADCAST_HOSTS = 100_000
#: Second-level names that belong to the suffix of a country, as in co.uk.
SHARED_NAMES = ["ac", "co", "com", "edu", "gov", "net", "or", "org"]


def url_host(url: Column) -> Column:
    """Host in lower case, empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """Path with its leading slash, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule ("domain/path") that covers the host or a parent of it and begins the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_parents(host: str = "host") -> dict[str, Column]:
    parts = F.split(F.col(host), r"\.")
    shared = (F.size(parts) > 2) & (F.length(F.element_at(parts, -1)) == 2) & F.get(parts, F.size(parts) - 2).isin(SHARED_NAMES)
    labels = F.when(shared, 2).otherwise(1)
    tail = lambda n: F.array_join(F.slice(parts, F.greatest(F.size(parts) - n + 1, F.lit(1)), n), ".")
    return {"suffix": tail(labels), "domain": tail(labels + 1)}


def _posterior(level: DataFrame, parents: DataFrame | None, name: str, above: str | None) -> DataFrame:
    """Add the beta posterior (good_, bad_) of each name, given its parents' mean as prior mean."""
    if parents is None:
        good, n = level.agg(F.sum("good"), F.sum("n")).first()
        level = level.withColumn("prior", F.lit(((good or 0) + 1) / ((n or 0) + 2)))
    else:
        level = level.join(parents.select(F.col(above), (F.col("a") / (F.col("a") + F.col("b"))).alias("prior")), above)
    level = level.checkpoint()
    chance = F.col("prior") * (1 - F.col("prior"))
    spread, expected, pairs = level.agg(F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2)), F.sum(F.col("n") * chance),
                                        F.sum(F.col("n") * (F.col("n") - 1) * chance)).first()
    alike = min(max((spread - expected) / pairs, 0.001), 0.9) if pairs else 0.1
    strength = (1 - alike) / alike
    return (level.withColumn("a", F.col("good") + strength * F.col("prior"))
            .withColumn("b", F.col("n") - F.col("good") + strength * (1 - F.col("prior"))))


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """(host, n, reputation, upper) from rows (host, good), ``good`` being true or false.

    ``reputation`` is the expected share of good pages and ``upper`` its upper bound, so many
    standard deviations higher. Rows with a null host or outcome tell nothing.
    """
    checkpoint_root(outcomes.sparkSession)
    hosts = (outcomes.dropna(subset=["host", "good"]).groupBy("host")
             .agg(F.sum(F.col("good").cast("long")).alias("good"), F.count("*").alias("n")).withColumns(_with_parents()).checkpoint())
    totals = [F.sum("good").alias("good"), F.sum("n").alias("n")]
    suffixes = _posterior(hosts.groupBy("suffix").agg(*totals), None, "suffix", None)
    domains = _posterior(hosts.groupBy("suffix", "domain").agg(*totals), suffixes, "domain", "suffix")
    known = _posterior(hosts, domains, "host", "domain")
    a, b = F.col("a"), F.col("b")
    deviation = F.sqrt(a * b / (a + b + 1)) / (a + b)
    return known.select("host", "n", (a / (a + b)).alias("reputation"), (a / (a + b) + deviations * deviation).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, block: list[str], allow: list[str], least: float = 0.5,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, reputation) for every page.

    The longest matching rule decides. Without one, a host is blocked if the upper bound of its
    reputation is below ``least``. A null URL, or one without a host, is allowed, as is a host
    of which nothing is known.
    """
    judged = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
    known = host_reputation(outcomes).checkpoint()
    if known.count() <= BROADCAST_HOSTS:
        known = F.broadcast(known)
    by_rule = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
    by_host = F.when(F.col("upper") < least, "block").otherwise("allow")
    return (judged.join(known, "host", "left")
            .select(key, "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "reputation"))

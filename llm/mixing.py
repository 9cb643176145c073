"""Mix sources to target weights by Poisson replication.

A source that should make up share w of N documents and has n of its own is repeated w * N / n
times on average. Every document draws its number of copies from a Poisson distribution with
that mean, by inverting the distribution at a number hashed from seed and document. So the
draw needs no state, is the same in every run and whatever the partitioning, and the mix hits
its targets up to chance. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsriver.session import checkpoint_root

#: A larger mean is split into equal draws of at most this mean, whose sum has the same distribution.
DRAW_MEAN = 32.0
#: Counts beyond this have a probability below 10**-15 at that mean.
DRAW_MOST = 100
#: Sources up to this number are broadcast, at less than a kilobyte each.
BROADCAST_SOURCES = 20_000


def _distribution(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(DRAW_MOST)), start, add, lambda state: state["sums"])


def source_rates(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", evenness: float = 0.5) -> DataFrame:
    """(source, n, rate): how often each source's documents should be repeated on average.

    ``weights`` has rows (source, weight), in any unit; a source that it lacks gets none. Without
    it, a source's weight is its size to the power 1 - ``evenness``: 0 keeps the mix, 1 levels it.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(1.0 - evenness)))
    else:
        given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
        sizes = (sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
                 .withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))))
    sizes = sizes.checkpoint()
    rows, weight = sizes.agg(F.sum("n"), F.sum("weight")).first()
    rate = F.col("weight") * F.lit((rows or 0) / weight if weight else 0.0) / F.col("n")
    return sizes.select("source", "n", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, seed: int = 0, key: str = "doc_id",
                source: str = "source", evenness: float = 0.5) -> DataFrame:
    """The documents, each repeated by its draw, in a global random order; all columns as they were.

    The result has about ``size`` times as many rows as ``docs``. Rows with equal keys share
    their draw, null keys included, and a null source is a source like any other.
    """
    rates = source_rates(docs, weights, source, evenness).withColumn("rate", F.col("rate") * size)
    draws = F.greatest(F.ceil(F.col("rate") / DRAW_MEAN), F.lit(1))
    rates = rates.select(F.col("source").alias("_source"), draws.alias("_draws"), _distribution(F.col("rate") / draws).alias("_sums"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    drawn = F.struct(*docs.columns).alias("row")
    rows = (docs.select(drawn, F.col(key).alias("_key"), F.col(source).alias("_own"))
            .join(rates, F.col("_own").eqNullSafe(F.col("_source"))))
    rows = rows.withColumn("_draw", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_draws"))))
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_key", "_draw"), 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("_sums", lambda p: p <= F.col("_point")))
    rows = rows.withColumn("_point", point).withColumn("_copies", copies).filter("_copies > 0")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    rows = rows.select("row", F.xxhash64(F.lit(seed), "_key", "_draw", "_copy").alias("_place"))
    return rows.repartition("_place").sortWithinPartitions("_place").select("row.*")

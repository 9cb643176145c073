import pandas as pd
from pyspark.sql import functions as F

from newsriver.session import BATCH_BYTES, ship_package


def test_batches_for_python_workers_are_bounded_in_bytes(spark):
    ship_package(spark)
    rows = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 20_000).alias("body"))

    @F.pandas_udf("long")
    def batch_bytes(bodies: pd.Series) -> pd.Series:
        return pd.Series(int(bodies.str.len().sum()), index=bodies.index)

    assert rows.select(F.max(batch_bytes("body"))).first()[0] < 1.1 * BATCH_BYTES


def test_a_session_keeps_its_own_limit_of_batches(spark):
    other = spark.newSession()
    other.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 12345)
    ship_package(other)
    assert other.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "12345"

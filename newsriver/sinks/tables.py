"""Commit helpers over plain Parquet folders.

* ``commit_once``: a unit of work (a load, a micro-batch) is written to its own
  folder; a rerun of the same unit finds the commit marker and reuses the rows.
* ``publish_version``/``current_version``: whole-table rewrites (pruned index,
  live landing set) go to a new version folder; readers switch to the newest
  committed version, so a path being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Parquet write to ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def commit_once(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier run committed it; return the
    committed rows as read back from storage."""
    spark = df.sparkSession
    if not committed(spark, path):
        w = df.write.mode("overwrite").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
    # The known schema also covers an empty partitioned write, which leaves no data files.
    return spark.read.format(fmt).schema(df.schema).load(path)


def has_data(spark: SparkSession, path: str) -> bool:
    """True when a folder holds at least one data file (hidden files excluded)."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Every data file in a folder (or the file itself) with a stamp that changes when it does."""
    fs, p = _fs(spark, path)
    found, it = {}, fs.listFiles(p, True) if fs.exists(p) else None
    while it is not None and it.hasNext():
        file = it.next()
        if not file.getPath().getName().startswith(("_", ".")):
            name = file.getPath().toString()
            found[name] = f"{name} {file.getModificationTime()} {file.getLen()}"
    return found


def committed_units(spark: SparkSession, table: str, prefix: str) -> list[str]:
    """Committed unit folders (``<prefix>=<value>``) under a table folder."""
    return [n for n in list_children(spark, table)
            if n.startswith(prefix + "=") and committed(spark, f"{table}/{n}")]


def read_units(spark: SparkSession, table: str, prefix: str, exclude: str | None = None) -> DataFrame | None:
    """Union of committed units of a table, optionally leaving one unit out."""
    names = [n for n in committed_units(spark, table, prefix)
             if n != f"{prefix}={exclude}" and has_data(spark, f"{table}/{n}")]
    if not names:
        return None
    return spark.read.option("basePath", table).parquet(*[f"{table}/{n}" for n in names])


def next_unit(spark: SparkSession, table: str, prefix: str = "run") -> str:
    """Folder of the table's next numbered unit; a unit that was never committed is written anew."""
    numbers = [int(n.split("=", 1)[1]) for n in committed_units(spark, table, prefix)]
    return f"{table}/{prefix}={max(numbers, default=0) + 1}"


def current_version(spark: SparkSession, table: str) -> str | None:
    versions = sorted(int(n.split("=", 1)[1]) for n in committed_units(spark, table, "v"))
    return f"{table}/v={versions[-1]}" if versions else None


def publish_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and return its path."""
    spark = df.sparkSession
    versions = [int(n.split("=", 1)[1]) for n in list_children(spark, table) if n.startswith("v=")]
    path = f"{table}/v={max(versions, default=0) + 1}"
    df.write.mode("errorifexists").parquet(path)
    return path

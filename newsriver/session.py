"""Session helpers: the shared work folder and table paths."""

from __future__ import annotations

import importlib
import io
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of a named input table under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a folder every executor can reach).
    Only a local-mode session without the setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="newsriver-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def warehouse(spark: SparkSession, folder: str | None = None) -> str:
    """The folder that holds a job's stores: the given one, or a new one for this run.

    A scheduled job names its folder, so that each run continues from the last. Without
    one, a job works on the input tables alone.
    """
    return folder or f"{checkpoint_root(spark).rstrip('/')}/newsriver-warehouse/{uuid.uuid4().hex}"


#: Most bytes of rows that a Python worker gets at once. Spark counts rows alone, and 10,000 landing files are 170 MB.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes of a batch sent to Python workers, unless the session has a limit of its own."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, BATCH_BYTES)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: str = __package__) -> None:
    """Make ``package`` importable by executor Python workers, once per application, and bound the batches they get.

    Other packages build on this one, which is sent with them. The package's source is zipped into the checkpoint folder through Spark's own
    file system layer, so any store works, and added with ``addPyFile``. A package
    that was itself loaded from an archive (``--py-files``) is there already.
    """
    bound_batches(spark)
    sc = spark.sparkContext
    key = (sc.applicationId, package)
    if key in _SHIPPED:
        return
    if package != __package__:
        ship_package(spark)
    folder = Path(importlib.import_module(package).__file__).parent
    if folder.is_dir():
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in sorted(folder.rglob("*.py")):
                archive.write(file, file.relative_to(folder.parent))
        target = f"{checkpoint_root(spark).rstrip('/')}/{package}-{sc.applicationId}.zip"
        path = sc._jvm.org.apache.hadoop.fs.Path(target)
        stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
        stream.write(packed.getvalue())
        stream.close()
        sc.addPyFile(path.toString())
    _SHIPPED.add(key)

"""The operators run on workers that get the packages from the session alone. All texts are made up."""

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
import corpus_pipeline
from llm.spelling_variants import spelling_variants
print("rows", corpus_pipeline.run(spark, sys.argv[2]).count(), spelling_variants(spark.createDataFrame([("written",)] * 2, "word string")).count())
"""


def test_packages_reach_the_workers(odd_root, tmp_path):
    """The job finds the packages by a path of its own, which its workers don't have."""
    script = tmp_path / "job.py"
    script.write_text(JOB)
    settings = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, script, Path(__file__).resolve().parents[2], odd_root], cwd=tmp_path, env=settings,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    rows, words = map(int, done.stdout.split("rows ")[1].split())
    assert rows > 0 and words == 1

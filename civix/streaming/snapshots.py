"""Batch-numbered snapshot folders on shared storage.

A micro-batch ``n`` reads the newest complete snapshot with a smaller number and
writes ``snapshot-<n>`` next to it. A replayed batch rewrites its own folder
from the same input, so replays are idempotent and the folder being read is
never overwritten. Only directory listings pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, base: str, prefix: str = "snapshot-") -> list[int]:
    """Numbers of the complete (``_SUCCESS``-marked) snapshot folders under ``base``."""
    root, fs = _fs(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def latest_before(spark: SparkSession, base: str, schema: T.StructType, batch_id: int | None = None,
                  prefix: str = "snapshot-") -> DataFrame:
    """The newest complete snapshot numbered below ``batch_id`` (all if None); empty when none."""
    done = [b for b in committed_batches(spark, base, prefix) if batch_id is None or b < batch_id]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{prefix}{done[-1]}")


def all_before(spark: SparkSession, base: str, schema: T.StructType, batch_id: int, prefix: str) -> DataFrame:
    """The rows of every complete batch folder numbered below ``batch_id``; empty when none."""
    done = [f"{base.rstrip('/')}/{prefix}{b}" for b in committed_batches(spark, base, prefix) if b < batch_id]
    return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)


def write_batch(df: DataFrame, base: str, batch_id: int, prefix: str = "snapshot-") -> str:
    """Write one batch's snapshot folder (replacing a partial or earlier attempt of the same batch)."""
    path = f"{base.rstrip('/')}/{prefix}{batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path

"""Shared-storage locations and lineage cuts.

Work folders live under the cluster's shared ``spark.checkpoint.dir``, never on a
machine-local temporary folder, so any executor can read what another wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; raises when none is set."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return d.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/civix/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder on shared storage that later sessions find under the same name.

    Each session's checkpoints lie in a folder of their own, so this one lies beside them.
    """
    return f"{checkpoint_dir(spark).rsplit('/', 1)[0]}/civix/{name}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``work_dir`` named and this run has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

"""A stored table kept in parts, so that an update rewrites only the parts it changes.

An update writes the changed parts into a new folder, and then a commit: a small table that names the folder of every
part. Readers follow the newest complete commit, so they see an update as a whole or not at all, and a run that fails
before its commit leaves the table as it was. Earlier commits stay readable. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civix.streaming import snapshots

_COMMIT = T.StructType([T.StructField(n, T.StringType()) for n in ("part", "folder", "mark")])
_PREFIX = "commit-"


class PartedTable:
    """A table under ``path`` whose rows belong to the part that ``part`` computes from their columns."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: Column):
        self.spark, self.path, self.schema, self.part = spark, path.rstrip("/"), schema, part.cast("string")

    def version(self) -> int | None:
        """Number of the newest commit, or None for a new table."""
        done = snapshots.committed_batches(self.spark, self.path, _PREFIX)
        return done[-1] if done else None

    def _commit(self, version: int | None) -> list[T.Row]:
        # One row per part comes to the driver, a number that the table's layout fixes.
        version = self.version() if version is None else version
        return [] if version is None else self.spark.read.schema(_COMMIT).parquet(f"{self.path}/{_PREFIX}{version}").collect()

    def mark(self) -> str | None:
        """The mark that the newest commit was given."""
        return next((r.mark for r in self._commit(None)), None)

    def parts(self, version: int | None = None) -> set[str]:
        return {r.part for r in self._commit(version) if r.part is not None}

    def read(self, version: int | None = None, parts: set[str] | None = None) -> DataFrame:
        """The table as of a commit, the newest by default, or only some of its ``parts``."""
        folders = [r.folder for r in self._commit(version) if r.part is not None and (parts is None or r.part in parts)]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, parts: set[str], mark: str = "") -> int:
        """Replace ``parts`` by ``rows``, which lie in these parts only, and return the new commit's number."""
        folder, before = f"{self.path}/data-{uuid.uuid4().hex[:12]}", self.version()
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        rows.select(*columns).withColumn("__part", self.part).hint("rebalance", "__part").write.partitionBy("__part").parquet(folder)
        kept = [(r.part, r.folder, mark) for r in self._commit(before) if r.part is not None and r.part not in parts]
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("__part", T.StringType())])).parquet(folder)
        new = [(r["__part"], f"{folder}/__part={r['__part']}", mark) for r in written.select("__part").distinct().collect()]
        if stray := {p for p, _, _ in new} - parts:
            raise ValueError(f"rows outside the replaced parts: {sorted(stray)[:5]}")
        number = 0 if before is None else before + 1
        # A commit of an empty table still carries its mark.
        snapshots.write_batch(self.spark.createDataFrame(kept + new or [(None, None, mark)], _COMMIT).coalesce(1), self.path, number, _PREFIX)
        return number

"""Typed readers for the source tables.

Every table is read with its declared schema, so nothing is inferred and a
column pruned by a query is never read from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civix import spec


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(spec.SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str | None]:
    """The folder that a stream of one table watches, and the pattern of its files there.

    A table stored as a folder of files is watched as it is. A stream cannot watch a single
    file, so for a table stored as one, it watches the folder around it for that name.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return path.toString(), None
    return source_dir, path.getName()


def store_money(c: Column | str) -> Column:
    """Money as the store keeps it: rounded half away from zero to whole pounds."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(spec.STORE_MONEY_TYPE)


@dataclass(frozen=True)
class SourceTables:
    """The five person-keyed source tables of one extract.

    arrears holds money as sent (pence); ``stored_arrears`` gives the whole-pound
    view that every downstream job uses.
    """

    person: DataFrame
    address: DataFrame
    arrears: DataFrame
    case_notes: DataFrame
    dependents: DataFrame

    def stored_arrears(self) -> DataFrame:
        cols = [store_money(c).alias(c) if c in spec.MONEY_COLUMNS else F.col(c)
                for c in self.arrears.columns]
        return self.arrears.select(*cols)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in spec.SOURCE_TABLES}


def read_sources(spark: SparkSession, source_dir: str) -> SourceTables:
    """Read the five source tables from one folder."""
    return SourceTables(**{name: read_table(spark, source_dir, name) for name in spec.SOURCE_TABLES})

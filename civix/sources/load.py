"""Load the raw source files into typed tables, coercing money as the store does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civix import spec
from civix.sources.tables import SourceTables, read_table, store_money


def typed_schema(name: str) -> T.StructType:
    """Schema of a typed table: money in whole pounds, everything else as declared."""
    fields = [T.StructField(f.name, spec.STORE_MONEY_TYPE if f.name in spec.MONEY_COLUMNS and name == "arrears"
                            else f.dataType) for f in spec.SCHEMAS[name].fields]
    return T.StructType(fields)


def load_sources(spark: SparkSession, source_dir: str, typed_dir: str) -> DataFrame:
    """Read the five raw tables with declared schemas and write typed tables to ``typed_dir``.

    Money is rounded half away from zero to whole pounds; nothing else changes (no
    trimming, no key check, repeats kept). Each table is written with mode
    overwrite, so a reload replaces earlier contents. n_rows counts the rows
    written; n_coerced counts the sent money values that rounding changed.
    Returns (table_name, n_rows, n_coerced).
    """
    rows = []
    for name in spec.SOURCE_TABLES:
        raw = read_table(spark, source_dir, name)
        coerced = F.lit(0)
        cols = []
        for c in raw.columns:
            if name == "arrears" and c in spec.MONEY_COLUMNS:
                changed = F.col(c).isNotNull() & (store_money(c).cast(spec.SENT_MONEY_TYPE) != F.col(c))
                coerced = coerced + F.when(changed, 1).otherwise(0)
                cols.append(store_money(c).alias(c))
            else:
                cols.append(F.col(c))
        path = f"{typed_dir.rstrip('/')}/{name}"
        raw.select(*cols).write.mode("overwrite").parquet(path)
        n_rows = spark.read.parquet(path).count()
        n_coerced = raw.agg(F.coalesce(F.sum(coerced), F.lit(0))).first()[0]
        rows.append((name, int(n_rows), int(n_coerced)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_coerced bigint")


def read_typed(spark: SparkSession, typed_dir: str) -> SourceTables:
    """The typed tables written by ``load_sources``.

    Money is already whole pounds here, so ``stored_arrears`` and every money
    builder give the same values as on the raw tables.
    """
    d = typed_dir.rstrip("/")
    return SourceTables(**{name: spark.read.schema(typed_schema(name)).parquet(f"{d}/{name}")
                           for name in spec.SOURCE_TABLES})

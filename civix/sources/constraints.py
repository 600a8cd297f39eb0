"""Key, reference, NULL and length rules the source database enforced on write.

Spark enforces no keys, so the rules become a violations report. Each rule is
one aggregate or one anti join; clean tables give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix import spec
from civix.sources.tables import SourceTables

_COLUMNS = ["table_name", "rule", "key_value", "n"]


def _primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                    F.col(key).cast("string").alias("key_value"), "n"))


def _foreign_key(df: DataFrame, table: str, person_ids: DataFrame) -> DataFrame:
    return (df.where(F.col("person_id").isNotNull())
            .join(person_ids, "person_id", "left_anti")
            .groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
                    F.col("person_id").cast("string").alias("key_value"), "n"))


def _not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return (df.where(any_null).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
            .select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
                    F.lit(None).cast("string").alias("key_value"), "n"))


def _max_length(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    key = "id" if table == "dependents" else "person_id"
    rules = F.array(*[F.when(F.length(c) > n, F.lit(f"max_length:{c}")) for c, n in limits.items()])
    return (df.select(F.col(key).cast("string").alias("key_value"), F.explode(rules).alias("rule"))
            .where(F.col("rule").isNotNull())
            .groupBy("rule", "key_value").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), "rule", "key_value", "n"))


def source_constraints(src: SourceTables) -> DataFrame:
    """One row per violation group: primary_key, foreign_key, not_null and max_length:<column>."""
    person_ids = src.person.select("person_id").where(F.col("person_id").isNotNull()).distinct()
    parts = []
    for table, df in src.as_dict().items():
        parts.append(_primary_key(df, table, spec.PRIMARY_KEYS[table]))
        keys = [spec.PRIMARY_KEYS[table]] + (["person_id"] if table == "dependents" else [])
        parts.append(_not_null(df, table, keys))
        if table != "person":
            parts.append(_foreign_key(df, table, person_ids))
        if table in spec.MAX_LENGTHS:
            parts.append(_max_length(df, table, spec.MAX_LENGTHS[table]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*_COLUMNS)

"""Incremental extraction jobs over a folder of source tables and its change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civix.operators import incremental
from civix.sources.tables import read_sources, read_table

DEFAULT_MARK = dt.datetime(2024, 4, 1)


def delta_change_feed(spark: SparkSession, source_dir: str, since: int = 0) -> DataFrame:
    """Re-extract the people changed after version ``since``, as upserts and deletes."""
    return incremental.delta_change_feed(read_table(spark, source_dir, "changes"),
                                         read_sources(spark, source_dir), since)


def delta_high_watermark(spark: SparkSession, source_dir: str, mark: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Change rows strictly after the stored mark, with the next mark."""
    return incremental.delta_high_watermark(read_table(spark, source_dir, "changes"), mark)


def delta_lookback(spark: SparkSession, source_dir: str, mark: dt.datetime = DEFAULT_MARK,
                   days: int = 7) -> DataFrame:
    """Change rows from the mark minus a lookback window."""
    return incremental.delta_lookback(read_table(spark, source_dir, "changes"), mark, days)

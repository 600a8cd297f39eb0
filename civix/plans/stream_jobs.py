"""Streaming jobs over a folder of tables: the change feed and the event history as streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civix.functions.session import work_dir
from civix.sources.tables import read_sources, read_table, stream_source
from civix.streaming.history_ingest import run_history_ingest
from civix.streaming.incremental_extract import run_incremental_extract


def incremental_extract_run(spark: SparkSession, source_dir: str, period: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Stream the change feed, re-extract changed people and upsert the delivered snapshot."""
    base = work_dir(spark, "incremental_extract")
    folder, pattern = stream_source(spark, source_dir, "changes")
    return run_incremental_extract(spark, folder, read_sources(spark, source_dir), f"{base}/out",
                                   f"{base}/checkpoint", period, file_glob=pattern)


def history_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw history into the clean event table, quarantining invalid rows."""
    base = work_dir(spark, "history_ingest")
    folder, pattern = stream_source(spark, source_dir, "history")
    return run_history_ingest(spark, folder, read_table(spark, source_dir, "person"), f"{base}/out",
                              f"{base}/checkpoint", file_glob=pattern)

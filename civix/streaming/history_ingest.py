"""Stream raw history events into a clean, de-duplicated event table with a quarantine.

Validation joins each micro-batch with the (static) person keys. A repeated
event_id is dropped within the batch and against earlier batches. Copies of an
event are identical rows, so they share an event month: the clean table is
partitioned by event month and batch number, and the check against earlier
batches reads only the months present in the batch. Each batch overwrites only
its own partitions, so a replay after a failure gives the same table. No event
time watermark is used: late rows are accepted whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civix import spec
from civix.functions import text
from civix.risk.features import KNOWN_KINDS

CLEAN_COLUMNS = tuple(f.name for f in spec.HISTORY_SCHEMA.fields)


def classify(events: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Events with ``kind`` normalised and ``reason`` (NULL when valid)."""
    known = person_ids.select("person_id").distinct().withColumn("__known", F.lit(True))
    kind = text.norm_kind("kind")
    reason = (F.when(F.col("__known").isNull(), "unknown_person")
              .when(~kind.isin(*KNOWN_KINDS) | kind.isNull(), "unknown_kind")
              .when(F.col("recorded_at") < F.col("event_ts"), "recorded_before_event"))
    return (events.join(known, "person_id", "left")
            .select(*[kind.alias("kind") if c == "kind" else F.col(c) for c in CLEAN_COLUMNS],
                    F.col("kind").alias("raw_kind"), reason.alias("reason")))


class HistoryIngest:
    """The per-batch work of the history ingest, usable from ``foreachBatch``."""

    def __init__(self, person_ids: DataFrame, out_dir: str):
        self.person_ids = person_ids
        self.clean_dir = f"{out_dir.rstrip('/')}/clean"
        self.quarantine_dir = f"{out_dir.rstrip('/')}/quarantine"

    def _earlier(self, spark: SparkSession, months: list, batch_id: int) -> DataFrame | None:
        from civix.streaming.snapshots import _fs
        root, fs = _fs(spark, self.clean_dir)
        if not fs.exists(root) or not months:
            return None
        clean = spark.read.option("basePath", self.clean_dir).parquet(self.clean_dir)
        return (clean.where(F.col("event_month").isin(*months) & (F.col("batch_id") < batch_id))
                .select("event_id"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = classify(batch, self.person_ids).persist()
        try:
            (rows.where(F.col("reason").isNotNull())
             .select(*[F.col("raw_kind").alias("kind") if c == "kind" else F.col(c) for c in CLEAN_COLUMNS], "reason")
             .withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
             .parquet(self.quarantine_dir))
            valid = (rows.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS).dropDuplicates(["event_id"])
                     .withColumn("event_month", F.date_format("event_ts", "yyyy-MM")))
            # At most one value per calendar month in the batch, bounded by the event time span.
            months = [r[0] for r in valid.select("event_month").distinct().collect()]
            earlier = self._earlier(spark, months, batch_id)
            if earlier is not None:
                valid = valid.join(earlier, "event_id", "left_anti")
            (valid.withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_month", "batch_id").parquet(self.clean_dir))
        finally:
            rows.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        return (spark.read.schema(spec.HISTORY_SCHEMA).option("basePath", self.clean_dir).parquet(self.clean_dir)
                .select(*CLEAN_COLUMNS))


def run_history_ingest(spark: SparkSession, history_dir: str, person: DataFrame, out_dir: str, checkpoint: str,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every history file under ``history_dir`` until caught up; return the clean table."""
    reader = spark.readStream.schema(spec.HISTORY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    job = HistoryIngest(person.select("person_id"), out_dir)
    query = (reader.parquet(history_dir).writeStream.foreachBatch(job)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return job.result(spark)

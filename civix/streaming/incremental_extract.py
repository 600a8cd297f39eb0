"""Restartable incremental extract driven by the change feed as a stream.

Each micro-batch of change rows names people whose rows may differ. They are
re-extracted from the current source tables (cut down to those people before
any join), rows whose UPN is shared anywhere in the source are quarantined,
the batch is validated, and the delivered snapshot is upserted on (UPN, period)
into a new batch-numbered snapshot. Structured Streaming commits the batch's
offsets only after ``foreachBatch`` returns, so a failed batch is replayed from
the last checkpoint and, being idempotent, gives the same snapshot.

Whether a UPN is shared can change without a change to the person who already had
it. Their row then leaves the target, and comes back once the UPN is theirs alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civix import spec
from civix.functions.session import cut_lineage
from civix.operators.extract import person_extract_with_id
from civix.operators.incremental import restrict_to, shared_upns
from civix.sources.tables import SourceTables
from civix.streaming import snapshots

TARGET_COLUMNS = ("person_id", "period", *spec.EXTRACT_COLUMNS)


class BatchValidationError(RuntimeError):
    """A micro-batch broke a delivery rule; it is not committed and will be replayed."""


def validate_batch(rows: DataFrame) -> None:
    """Mandatory fields present, gender coded and UPN unique within the batch; raises otherwise."""
    r = rows.agg(
        F.count(F.when(F.col("upn").isNull() | F.col("dob").isNull(), 1)).alias("missing"),
        F.count(F.when(~F.col("gender").isin(*spec.GENDER_OUTPUT_CODES), 1)).alias("gender"),
        (F.count(F.lit(1)) - F.count_distinct("upn")).alias("repeated")).first()
    if r["missing"] or r["gender"] or r["repeated"]:
        raise BatchValidationError(f"batch failed validation: {r.asDict()}")


def upsert_people(previous: DataFrame, people: DataFrame, rows: DataFrame, period: dt.date) -> DataFrame:
    """Previous snapshot minus the batch's keys and its people's rows of ``period``, plus the batch rows."""
    kept = (previous.join(people.withColumn("period", F.lit(period)), ["person_id", "period"], "left_anti")
            .join(rows.select("upn", "period"), ["upn", "period"], "left_anti"))
    return kept.select(*TARGET_COLUMNS).unionByName(rows.select(*TARGET_COLUMNS))


class IncrementalExtract:
    """The per-batch work of the incremental extract, usable from ``foreachBatch``."""

    def __init__(self, src: SourceTables, target_dir: str, period: dt.date):
        self.src = src
        self.target_dir = target_dir.rstrip("/")
        self.period = period
        # UPNs shared anywhere in the source: computed once per run and materialised.
        self.shared = cut_lineage(shared_upns(person_extract_with_id(src)))

    def target_schema(self, spark: SparkSession) -> T.StructType:
        fields = person_extract_with_id(self.src).select(*spec.EXTRACT_COLUMNS).schema.fields
        return T.StructType([T.StructField("person_id", T.LongType()), T.StructField("period", T.DateType()),
                             *fields])

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        schema = self.target_schema(spark)
        shared = self.shared.select("upn", F.lit(self.period).alias("period"))
        before = snapshots.latest_before(spark, f"{self.target_dir}/target", schema, batch_id)
        held_back = (snapshots.all_before(spark, f"{self.target_dir}/quarantine", schema, batch_id, prefix="batch-")
                     .unionByName(before.join(shared, ["upn", "period"], "left_semi").select(*TARGET_COLUMNS))
                     .where(F.col("period") == F.lit(self.period)))
        # People held back earlier are looked at again with those who changed.
        people = cut_lineage(changes.select("person_id").unionByName(held_back.select("person_id")).distinct())
        extracted = person_extract_with_id(restrict_to(self.src, people)).withColumn("period", F.lit(self.period))
        quarantined = extracted.join(self.shared, "upn", "left_semi")
        good = cut_lineage(extracted.join(self.shared, "upn", "left_anti"))
        validate_batch(good)
        snapshots.write_batch(quarantined.select(*TARGET_COLUMNS), f"{self.target_dir}/quarantine", batch_id,
                              prefix="batch-")
        snapshots.write_batch(upsert_people(before, people, good, self.period), f"{self.target_dir}/target", batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """The newest committed target snapshot."""
        return snapshots.latest_before(spark, f"{self.target_dir}/target", self.target_schema(spark))


def run_incremental_extract(spark: SparkSession, changes_dir: str, src: SourceTables, target_dir: str,
                            checkpoint: str, period: dt.date, file_glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the change feed under ``changes_dir`` as a stream until caught up; return the target."""
    reader = spark.readStream.schema(spec.CHANGES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    job = IncrementalExtract(src, target_dir, period)
    query = (reader.parquet(changes_dir).writeStream.foreachBatch(job)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return job.result(spark)

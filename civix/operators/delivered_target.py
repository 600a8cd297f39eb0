"""The stored delivery, kept in step with its source and rewritten only where it changes.

The target is kept in parts by a hash of the UPN. An update extracts the source, finds the parts in which any row came,
went or changed, checks their new rows and replaces them in one commit. A UPN that more than one person holds is not
delivered, so it leaves the target even if its own person did not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civix import spec
from civix.functions.session import cut_lineage
from civix.operators.extract import person_extract_with_id
from civix.operators.incremental import row_hash, without_shared_upns
from civix.sources.parts import PartedTable
from civix.sources.tables import SourceTables

PARTS = 256
_FIELDS = ["person_id", *spec.EXTRACT_COLUMNS]


class InvalidDelivery(RuntimeError):
    """The new rows break a delivery rule, so nothing was committed."""


def delivered_target(spark: SparkSession, path: str, src: SourceTables, parts: int = PARTS) -> PartedTable:
    """The target under ``path``; a stored one must be opened with the number of parts it was made with."""
    schema = T.StructType([*person_extract_with_id(src).select(*_FIELDS).schema.fields, T.StructField("last_run", T.IntegerType())])
    return PartedTable(spark, path, schema, F.pmod(F.xxhash64("upn"), F.lit(parts)))


def validate(rows: DataFrame) -> None:
    """Raise unless every row has a date of birth, a coded gender and a UPN of its own."""
    r = rows.agg(F.count_if(F.col("upn").isNull() | F.col("dob").isNull()).alias("missing"),
                 F.count_if(~F.coalesce(F.col("gender").isin(*spec.GENDER_OUTPUT_CODES), F.lit(False))).alias("gender"),
                 (F.count(F.lit(1)) - F.count_distinct("upn")).alias("repeated")).first()
    if any(r):
        raise InvalidDelivery(f"rows that break a rule: {r.asDict()}")


def update(target: PartedTable, src: SourceTables, run: int) -> set[str]:
    """Bring the target to the state of ``src`` and return the parts that were rewritten, none if nothing changed.

    ``last_run`` names the run that last changed a row; rows that stay as they are keep theirs.
    """
    fresh = cut_lineage(without_shared_upns(person_extract_with_id(src)).select(*_FIELDS).withColumn("digest", row_hash(_FIELDS)).withColumn("part", target.part))
    stored = target.read().select(F.col("upn").alias("upn"), row_hash(_FIELDS).alias("was"), "last_run", target.part.alias("old_part"))
    both = cut_lineage(fresh.select("upn", "digest", "part").join(stored, "upn", "full_outer"))
    differs = ~F.col("digest").eqNullSafe(F.col("was"))
    touched = {r.part for r in both.where(differs).select(F.coalesce("part", "old_part").alias("part")).distinct().collect()}
    if not touched and target.version() is not None:
        return touched
    kept = both.where(~differs).select("upn", "last_run")
    rows = (fresh.where(F.col("part").isin(*touched)).join(kept, "upn", "left")
            .select(*_FIELDS, F.coalesce("last_run", F.lit(run)).cast("int").alias("last_run")))
    validate(rows)
    target.replace(rows, touched, str(run))
    return touched

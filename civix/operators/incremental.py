"""Incremental extraction: change feeds, watermarks, snapshot diffs and idempotent upserts.

No table format with MERGE is assumed. A snapshot is a set of Parquet files, and an
upsert writes a new snapshot next to the one it reads (anti join plus union), so a
failed or repeated run never damages the snapshot it started from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix.functions.time import ntz
from civix import spec
from civix.operators.extract import person_extract_with_id
from civix.sources.tables import SourceTables


def changed_people(changes: DataFrame, since: int = 0) -> DataFrame:
    """Distinct person_id of change rows with version above ``since`` (repeated rows count once)."""
    return changes.where(F.col("version") > F.lit(since)).select("person_id").distinct()


def restrict_to(src: SourceTables, people: DataFrame) -> SourceTables:
    """The source tables cut down to the given people before any join.

    Each table is semi-joined on person_id, so re-extracting a few changed people
    reads the big tables once and joins only their rows.
    """
    ids = people.select("person_id")
    return SourceTables(**{name: df.join(ids, "person_id", "left_semi") for name, df in src.as_dict().items()})


def delta_change_feed(changes: DataFrame, src: SourceTables, since: int = 0) -> DataFrame:
    """Upserts (the person's extract rows) and deletes for every person changed after ``since``.

    A person with no accepted extract row (gone from person, or now rejected) gets
    one 'delete' row with NULL fields; unchanged people never appear.
    """
    people = changed_people(changes, since)
    rows = person_extract_with_id(restrict_to(src, people), use_address_upn=True)
    upserts = rows.select("person_id", F.lit("upsert").alias("op"), *spec.EXTRACT_COLUMNS)
    deletes = (people.join(rows.select("person_id"), "person_id", "left_anti")
               .select("person_id", F.lit("delete").alias("op"),
                       *[F.lit(None).cast(f.dataType).alias(f.name) for f in upserts.schema.fields
                         if f.name in spec.EXTRACT_COLUMNS]))
    return upserts.unionByName(deletes)


def delta_high_watermark(changes: DataFrame, mark: dt.datetime) -> DataFrame:
    """Change rows strictly after ``mark`` with ``next_mark``, the largest changed_at among them.

    Late rows at or before the mark are missed by design of this method; see
    ``delta_lookback``. The filter reaches the Parquet scan.
    """
    rows = changes.where(F.col("changed_at") > ntz(mark))
    # One scalar comes back to the driver; the rows themselves never do.
    next_mark = rows.agg(F.max("changed_at")).first()[0]
    return rows.withColumn("next_mark", (ntz(next_mark) if next_mark is not None else F.lit(None).cast("timestamp_ntz")))


def delta_lookback(changes: DataFrame, mark: dt.datetime, days: int = 7) -> DataFrame:
    """Change rows after ``mark`` minus ``days``, so late-arriving rows are read again.

    Rows just before the mark are read by two runs, so what consumes this must be
    idempotent (``delta_upsert`` is).
    """
    start = mark - dt.timedelta(days=days)
    return changes.where(F.col("changed_at") > ntz(start))


def row_hash(columns: list[str]) -> F.Column:
    """SHA-256 of a row's fields; NULL and the empty string hash differently."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), 256)


def delta_snapshot_diff(previous: DataFrame, current: DataFrame, key: str = "upn",
                        fields: tuple[str, ...] = spec.EXTRACT_COLUMNS) -> DataFrame:
    """Per key, 'New', 'Changed' or 'Deleted' between two snapshots; unchanged keys are omitted.

    Rows are compared by full-row hashes, so the join carries one short string per side.
    """
    def hashed(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key), row_hash(list(fields)).alias(name))

    joined = hashed(previous, "h_prev").join(hashed(current, "h_curr"), key, "full_outer")
    change = (F.when(F.col("h_prev").isNull(), "New")
              .when(F.col("h_curr").isNull(), "Deleted")
              .when(F.col("h_prev") != F.col("h_curr"), "Changed"))
    return joined.select(key, change.alias("change")).where(F.col("change").isNotNull())


def delta_upsert(target: DataFrame, batch: DataFrame, keys: tuple[str, ...] = ("upn", "period")) -> DataFrame:
    """Target rows whose key is in the batch replaced by the batch rows, new keys added.

    (target minus batch keys) plus batch: applying the same batch twice changes nothing.
    """
    kept = target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("period",)) -> DataFrame:
    """Write a snapshot as a new folder and read it back; never called on the folder being read."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).option("basePath", path).parquet(path).select(*df.columns)


def shared_upns(extract_rows: DataFrame) -> DataFrame:
    """UPNs that occur on more than one extract row."""
    return (extract_rows.groupBy("upn").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).select("upn"))


def without_shared_upns(extract_rows: DataFrame) -> DataFrame:
    """Extract rows whose UPN occurs on no other row."""
    return extract_rows.join(shared_upns(extract_rows), "upn", "left_anti")

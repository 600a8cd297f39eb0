"""Monthly emergency care of older residents by locality, for those who plan services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix.functions import text
from civix.risk.features import age_at, clean_events

MEASURES = ("residents", "emergency_admissions", "bed_days", "ae_visits", "falls")


def resident_localities(address: DataFrame, areas: DataFrame) -> DataFrame:
    """(person_id, locality): that of the first known postcode district, in code-point order, of a person's addresses."""
    districts = address.select("person_id", text.postcode_district("postcode").alias("district"))
    return (districts.join(areas.select("district", "locality"), "district")
            .groupBy("person_id").agg(F.min(F.struct("district", "locality")).alias("first")).select("person_id", "first.locality"))


def emergency_demand(person: DataFrame, history: DataFrame, address: DataFrame, areas: DataFrame, min_age: int = 65) -> DataFrame:
    """One row per month and locality: residents of ``min_age`` or over, and their emergency admissions, bed days, A&E visits and falls.

    Age counts at the first of the month. Events count in the month they happened, whenever they were recorded, and a
    repeated event counts once. Months are those with any event; a locality without events in one has zeros. Bed days
    are those of emergency admissions; unknown and negative stays count as 0.
    """
    # At most twelve values a year.
    months = [r[0] for r in history.select(F.trunc("event_ts", "month").alias("m")).where("m is not null").distinct().collect()]
    people = person.where(F.col("dob").isNotNull()).select("person_id", "dob").join(resident_localities(address, areas), "person_id", "left")
    old_enough = age_at(F.col("dob"), F.col("month")) >= min_age
    dates = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    residents = people.select("locality", "dob", F.explode(dates).alias("month")).where(old_enough).select("month", "locality", F.lit(1).alias("residents"))

    emergency = (F.col("kind") == "admission") & (F.col("code") == "EM")
    stay = F.greatest(F.coalesce("value", F.lit(0.0)), F.lit(0.0))
    # One row per person and month, so a person with very many events doesn't burden the join.
    events = (clean_events(history.where(text.norm_kind("kind").isin("admission", "ae_visit", "fall"))).groupBy("person_id", "month")
              .agg(F.count_if(emergency).alias("emergency_admissions"), F.sum(F.when(emergency, stay)).alias("bed_days"),
                   F.count_if(F.col("kind") == "ae_visit").alias("ae_visits"), F.count_if(F.col("kind") == "fall").alias("falls")))
    events = events.join(people, "person_id").where(old_enough).select("month", "locality", *MEASURES[1:])
    totals = (residents.unionByName(events, allowMissingColumns=True).groupBy("month", "locality")
              .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]))
    return totals.withColumn("admissions_per_1000", 1000 * F.col("emergency_admissions") / F.col("residents"))

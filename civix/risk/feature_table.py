"""Monthly upkeep of the stored feature table: a new month is added, and labels are filled in or corrected.

The table is kept in one part per prediction date. Features of a stored row never change, since they use only what was
recorded before its date. Its label is known a year later, and an outcome that is recorded late can still turn it from 0
to 1. So a refresh builds only new dates in full and rewrites only the dates with such labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civix.functions import text
from civix.functions.session import cut_lineage
from civix.functions.time import ntz
from civix.risk import features as fe
from civix.sources.parts import PartedTable

COLUMNS = ("person_id", "as_of", "age", "n_conditions", "n_ltc", "n_medications_12m", "acb_score", "admissions_12m", "ae_visits_12m", "falls_12m",
           "care_hours_latest", "deprivation_decile", "frailty_index", "consult_rate", "consult_slope", "escalated", "label")


def add_months(d: dt.date, n: int) -> dt.date:
    """The first day of the month ``n`` months after that of ``d``."""
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def panel_as_known(tables: dict[str, DataFrame], dates: list[dt.date], mark: dt.date) -> DataFrame:
    """Feature rows of ``dates`` from what was recorded before ``mark``; labels not yet known then are null."""
    history = tables["history"].where(F.col("recorded_at") < ntz(mark))
    return fe.feature_panel(tables["person"], history, tables["address"], tables["areas"], tables["value_sets"], dates, data_end=mark).select(*COLUMNS)


def build(table: PartedTable, tables: dict[str, DataFrame], start: dt.date, mark: dt.date) -> None:
    """Store the whole table as known at ``mark``, with prediction dates from ``start`` on."""
    dates = fe.month_starts(start, mark)
    table.replace(panel_as_known(tables, dates, mark), {d.isoformat() for d in dates} | table.parts(), mark.isoformat())


def outcome_dates(history: DataFrame) -> DataFrame:
    """(person_id, as_of): the prediction dates in whose following year a fall, emergency admission or care escalation lies."""
    kind = text.norm_kind("kind")
    adverse = ((kind == "fall") | ((kind == "admission") & (F.col("code") == "EM")) | ((kind == "care_package") & F.col("code").isin(*fe.ESCALATION_CODES)))
    month = F.trunc(F.col("event_ts").cast("date"), "month")
    months = F.sequence(F.add_months(month, 1 - fe.LABEL_HORIZON_MONTHS), month, F.expr("interval 1 month"))
    # Distinct months first: a person with many events gives one row for each.
    return (history.where(adverse).select("person_id", month.alias("month"), months.alias("months")).distinct()
            .select("person_id", F.explode("months").alias("as_of")).distinct())


def refresh(table: PartedTable, tables: dict[str, DataFrame], mark: dt.date) -> None:
    """Bring the stored table to what is known at ``mark``. Refreshing to the same or an earlier mark changes nothing."""
    known = dt.date.fromisoformat(table.mark())
    if mark <= known:
        return
    stored = {dt.date.fromisoformat(p) for p in table.parts()}
    new = fe.month_starts(add_months(known, 1), mark)
    matured = {d for d in stored if known < add_months(d, fe.LABEL_HORIZON_MONTHS) <= mark}
    labelled = {d for d in stored if add_months(d, fe.LABEL_HORIZON_MONTHS) <= mark}
    recorded = F.col("recorded_at")
    fresh = recorded >= ntz(known)
    if matured:
        fresh |= F.col("event_ts") >= ntz(min(matured))
    found = outcome_dates(tables["history"].where((recorded < ntz(mark)) & fresh)).where(F.col("as_of").isin(*labelled)).withColumn("happened", F.lit(True))
    found = cut_lineage(found)
    # Of the dates with a known label, only those where it turns out wrong are rewritten; their number is that of months.
    old = table.read(parts={d.isoformat() for d in labelled - matured})
    corrected = {r.as_of for r in old.where("label = 0").join(found, ["person_id", "as_of"], "left_semi").select("as_of").distinct().collect()}
    touched = {d.isoformat() for d in matured | corrected}
    label = F.when(F.col("happened"), F.lit(1)).otherwise(F.coalesce("label", F.lit(0)))
    rows = table.read(parts=touched).join(found, ["person_id", "as_of"], "left").withColumn("label", label).select(*COLUMNS)
    if new:
        rows = rows.unionByName(panel_as_known(tables, new, mark))
    table.replace(rows, touched | {d.isoformat() for d in new}, mark.isoformat())


def changes(table: PartedTable, before: int) -> DataFrame:
    """Per prediction date, what changed since commit ``before``: n_rows, n_added, n_matured and n_corrected."""
    old = table.read(before).select("person_id", "as_of", F.col("label").alias("was"), F.lit(True).alias("stored"))
    rows = table.read().select("person_id", "as_of", "label").join(old, ["person_id", "as_of"], "left")
    return rows.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("stored").isNull()).alias("n_added"),
        F.count_if(F.col("stored") & F.col("was").isNull() & F.col("label").isNotNull()).alias("n_matured"),
        F.count_if((F.col("was") == 0) & (F.col("label") == 1)).alias("n_corrected"))


SCHEMA = T.StructType([T.StructField("person_id", T.LongType()), T.StructField("as_of", T.DateType()), T.StructField("age", T.IntegerType()),
                       *[T.StructField(c, T.LongType()) for c in ("n_conditions", "n_ltc", "n_medications_12m")], T.StructField("acb_score", T.DoubleType()),
                       *[T.StructField(c, T.LongType()) for c in ("admissions_12m", "ae_visits_12m", "falls_12m")], T.StructField("care_hours_latest", T.DoubleType()),
                       T.StructField("deprivation_decile", T.IntegerType()), *[T.StructField(c, T.DoubleType()) for c in ("frailty_index", "consult_rate", "consult_slope")],
                       T.StructField("escalated", T.BooleanType()), T.StructField("label", T.IntegerType())])

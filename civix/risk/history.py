"""Quality of the raw event history and late-arriving outcome events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix.functions.time import ntz
from civix.functions import text
from civix.risk.features import COHORT_AGE, ESCALATION_CODES, KNOWN_KINDS, LABEL_HORIZON_MONTHS, age_at

HISTORY_ISSUES = ("orphan_person", "unknown_kind", "nonstandard_kind", "repeated_event", "late_recorded",
                  "negative_stay", "excess_care_hours", "null_code")


def dq_history_issues(history: DataFrame, person: DataFrame) -> DataFrame:
    """Rows per history quality issue; all eight issues always appear."""
    ids = person.select("person_id").distinct().withColumn("__known", F.lit(True))
    kind = text.norm_kind("kind")
    h = history.join(ids, "person_id", "left")
    counts = h.agg(
        F.count(F.when(F.col("__known").isNull(), 1)).alias("orphan_person"),
        F.count(F.when(~kind.isin(*KNOWN_KINDS), 1)).alias("unknown_kind"),
        F.count(F.when(kind.isin(*KNOWN_KINDS) & ~F.col("kind").isin(*KNOWN_KINDS), 1)).alias("nonstandard_kind"),
        F.count(F.when(F.col("recorded_at") > F.col("event_ts") + F.expr("INTERVAL 30 DAYS"), 1)).alias("late_recorded"),
        F.count(F.when((kind == "admission") & (F.col("value") < 0), 1)).alias("negative_stay"),
        F.count(F.when((kind == "care_hours") & (F.col("value") > 168), 1)).alias("excess_care_hours"),
        F.count(F.when(F.col("code").isNull(), 1)).alias("null_code"),
        F.count(F.lit(1)).alias("__rows"))
    distinct_ids = history.select("event_id").distinct().agg(F.count(F.lit(1)).alias("__ids"))
    repeated = distinct_ids.select(F.col("__ids").alias("d"))
    c, r = counts.first(), repeated.first()
    rows = [(name, int(c[name])) for name in HISTORY_ISSUES if name != "repeated_event"]
    rows.insert(3, ("repeated_event", int(c["__rows"]) - int(r["d"])))
    return history.sparkSession.createDataFrame(rows, "issue string, n bigint")


def is_adverse(kind: F.Column, code: F.Column) -> F.Column:
    """Outcome events: a fall, an emergency admission or a care-package escalation."""
    return ((kind == "fall") | ((kind == "admission") & (code == "EM"))
            | ((kind == "care_package") & code.isin(*ESCALATION_CODES)))


def history_late_reprocess(history: DataFrame, person: DataFrame, as_of_dates: Sequence[dt.date],
                           mark: dt.datetime, lookback_days: int = 7) -> DataFrame:
    """(person_id, as_of, label) of past prediction dates whose label a late adverse row changes.

    A late row counts for the at most twelve prediction months whose outcome
    window holds its event time, so each row is expanded into at most twelve
    months and never joined to every date. Labels computed on all history are 1.
    """
    since = mark - dt.timedelta(days=lookback_days)
    kind = text.norm_kind("kind")
    late = history.where((F.col("recorded_at") > ntz(since)) & is_adverse(kind, F.col("code")))
    e = F.trunc(F.col("event_ts").cast("date"), "month")
    first, last = min(as_of_dates), max(as_of_dates)
    lo, hi = F.greatest(F.add_months(e, -(LABEL_HORIZON_MONTHS - 1)), F.lit(first)), F.least(e, F.lit(last))
    months = F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
    hit = (late.where(lo <= hi).select("person_id", F.explode(months).alias("as_of"))
           .where(F.col("as_of").isin(*as_of_dates)).distinct())
    # Age is judged on the months found. The cohort of all dates has many times the rows of person, which the planner
    # does not foresee, so it would be broadcast; the hint keeps person itself distributed at any size.
    born = person.select(F.col("person_id").alias("__id"), "dob").hint("merge")
    member = (F.col("person_id") == F.col("__id")) & (age_at(F.col("dob"), F.col("as_of")) >= COHORT_AGE)
    return hit.join(born, member, "left_semi").select("person_id", "as_of", F.lit(1).alias("label"))

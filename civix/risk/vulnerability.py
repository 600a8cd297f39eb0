"""Further model inputs: multimorbidity, many medicines, clinical frailty, living alone and concerns in notes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix.functions import text
from civix.functions.time import ntz
from civix.risk.features import care_order_key
from civix.risk.reports import NOTE_CONCEPTS


def latest_frailty_score(history: DataFrame, as_of: dt.date) -> DataFrame:
    """(person_id, cfs_latest): the latest clinical frailty score that had happened and been recorded before ``as_of``."""
    scores = history.where((text.norm_kind("kind") == "assessment") & (F.col("code") == "CFS") & F.col("value").isNotNull()
                           & (F.col("event_ts") < ntz(as_of)) & (F.col("recorded_at") < ntz(as_of)))
    return scores.groupBy("person_id").agg(F.max_by("value", care_order_key(F.col("event_ts"), F.col("event_id"))).alias("cfs_latest"))


def living_alone(matches: DataFrame, registrations: DataFrame, as_of: dt.date) -> DataFrame:
    """(person_id, lives_alone): as the latest linked registration before ``as_of`` that knows it says.

    ``matches`` comes from ``risk_person_match``. People without such a registration have no row.
    """
    known = (registrations.where((F.col("registered_at") < ntz(as_of)) & F.col("lives_alone").isNotNull())
             .select("record_id", "registered_at", "lives_alone"))
    return (matches.where(F.col("person_id").isNotNull()).select("record_id", "person_id").join(known, "record_id")
            .groupBy("person_id").agg(F.max(F.struct("registered_at", "record_id", "lives_alone")).alias("latest"))
            .select("person_id", "latest.lives_alone"))


def vulnerability_features(panel: DataFrame, frailty: DataFrame, alone: DataFrame, note_flags: DataFrame) -> DataFrame:
    """One row per resident of a one-date ``panel``; what is not known of a resident is null.

    Notes carry no date, so their flags are the same at every date, and may know more than was known then.
    """
    notes = note_flags.select("person_id", *[F.col(c).alias(f"note_{c}") for c in NOTE_CONCEPTS])
    wide = panel.select("person_id", "as_of", (F.col("n_ltc") >= 2).alias("multimorbidity"),
                        (F.col("n_medications_12m") >= 5).alias("medicines_5"), (F.col("n_medications_12m") >= 10).alias("medicines_10"))
    for known in (frailty, alone, notes):
        wide = wide.join(known, "person_id", "left")
    return wide

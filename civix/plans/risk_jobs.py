"""Frailty-risk jobs over a folder of source tables, history and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civix.functions.session import cut_lineage
from civix.risk import features as fe
from civix.risk import demand, drift, matching, reports, residents, vulnerability
from civix.sources.tables import read_table

AS_OF = dt.date(2023, 1, 1)


def _panel(spark: SparkSession, source_dir: str, dates) -> DataFrame:
    tables = {name: read_table(spark, source_dir, name)
              for name in ("person", "history", "address", "areas", "value_sets")}
    return fe.feature_panel(tables["person"], tables["history"], tables["address"], tables["areas"],
                            tables["value_sets"], dates)


def risk_cohort(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF, min_age: int = 65) -> DataFrame:
    """Residents aged 65 or over at the prediction date, with age in completed years."""
    return fe.cohort(read_table(spark, source_dir, "person"), [as_of], min_age)


def risk_features(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Point-in-time features per cohort resident."""
    return _panel(spark, source_dir, [as_of]).select("person_id", *fe.FEATURE_COLUMNS)


def risk_frailty_index(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of listed frailty deficits on record before the prediction date."""
    return _panel(spark, source_dir, [as_of]).select("person_id", "n_deficits", "frailty_index")


def risk_trends(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Consultation rate and trend over the last year, and recent care escalation."""
    return _panel(spark, source_dir, [as_of]).select("person_id", "consult_rate", "consult_slope", "escalated")


def risk_label(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Adverse event in the twelve months after the prediction date."""
    return _panel(spark, source_dir, [as_of]).select("person_id", "as_of", "label")


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def risk_note_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Falls, confusion, not coping and carer strain mentioned in case notes."""
    return reports.risk_note_flags(_table(spark, source_dir, "case_notes"), _table(spark, source_dir, "value_sets"))


def risk_missingness(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Missing-data flag rates by deprivation decile."""
    return reports.risk_missingness(_panel(spark, source_dir, [as_of]))


def risk_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implausible ages, negative stays, impossible care hours and likely duplicate people."""
    return reports.risk_outliers(_table(spark, source_dir, "person"), _table(spark, source_dir, "history"),
                                 _table(spark, source_dir, "address"))


def risk_segments(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Class balance overall and by age band, deprivation decile and region."""
    return reports.risk_segments(_panel(spark, source_dir, [as_of]))


def risk_correlation(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Pairwise Pearson correlation of the numeric features."""
    return reports.risk_correlation(_panel(spark, source_dir, [as_of]))


def risk_person_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration records linked to one resident by NINO, then by surname, DOB and postcode."""
    return matching.risk_person_match(_table(spark, source_dir, "registrations"), _table(spark, source_dir, "person"),
                                      _table(spark, source_dir, "address"))


def resident_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identity clusters of person rows and registration records."""
    return matching.resident_clusters(_table(spark, source_dir, "registrations"), _table(spark, source_dir, "person"),
                                      _table(spark, source_dir, "address"))


BASELINE = dt.date(2022, 1, 1)


def drift_psi(spark: SparkSession, source_dir: str, baseline: dt.date = BASELINE,
              current: dt.date = AS_OF) -> DataFrame:
    """Population stability index per feature between two prediction dates."""
    panel = cut_lineage(_panel(spark, source_dir, [baseline, current]))
    return drift.drift_psi(panel.where(F.col("as_of") == F.lit(baseline)), panel.where(F.col("as_of") == F.lit(current)))


def drift_ks(spark: SparkSession, source_dir: str, baseline: dt.date = BASELINE,
             current: dt.date = AS_OF) -> DataFrame:
    """Kolmogorov-Smirnov distance per feature between two prediction dates."""
    panel = cut_lineage(_panel(spark, source_dir, [baseline, current]))
    return drift.drift_ks(panel.where(F.col("as_of") == F.lit(baseline)), panel.where(F.col("as_of") == F.lit(current)))


def feature_quantiles_approx(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Approximate deciles of every numeric feature at the prediction date."""
    return drift.feature_quantiles_approx(_panel(spark, source_dir, [as_of]))


def history_coverage_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and approximate distinct people per source and month."""
    return drift.history_coverage_approx(_table(spark, source_dir, "history"))


def _identities(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, name) for name in ("registrations", "person", "address")]


def match_review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched registrations with the people they most resemble, for a professional to decide."""
    return residents.match_review_queue(*_identities(spark, source_dir))


def resident_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """One merged row per resident from the person table and the registrations of all other systems."""
    return residents.resident_record(*_identities(spark, source_dir))


def emergency_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emergency admissions, bed days, A&E visits and falls of older residents, by month and locality."""
    return demand.emergency_demand(*[_table(spark, source_dir, name) for name in ("person", "history", "address", "areas")])


def risk_vulnerability_features(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Wider model inputs per cohort resident, as known before the prediction date."""
    registrations = _table(spark, source_dir, "registrations")
    matches = matching.risk_person_match(registrations, _table(spark, source_dir, "person"), _table(spark, source_dir, "address"))
    return vulnerability.vulnerability_features(
        _panel(spark, source_dir, [as_of]), vulnerability.latest_frailty_score(_table(spark, source_dir, "history"), as_of),
        vulnerability.living_alone(matches, registrations, as_of), risk_note_flags(spark, source_dir))

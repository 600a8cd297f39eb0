"""Extract jobs over a folder of source tables (``<dir>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civix.operators import extract
from civix.sources.tables import read_sources


def person_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship extract: one cleaned 12-field row per accepted person, UPN from address."""
    return extract.person_extract(read_sources(spark, source_dir), use_address_upn=True)


def person_extract_by_person_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract with person_id as UPN, so only a missing date of birth rejects."""
    return extract.person_extract(read_sources(spark, source_dir), use_address_upn=False)


def person_standardised(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every joined person row with the twelve fields standardised, before the mandatory filter."""
    return extract.person_standardised(read_sources(spark, source_dir), use_address_upn=True)


def reject_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """People failing a mandatory rule, with raw names and reasons."""
    src = read_sources(spark, source_dir)
    return extract.reject_rows(src.person, src.address, use_address_upn=True)


def control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row control totals of the source tables."""
    src = read_sources(spark, source_dir)
    return extract.control_totals(src.person, src.arrears, src.dependents)


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the five source tables."""
    return extract.source_row_counts(read_sources(spark, source_dir))


def dependent_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dependents per person, 0 when none."""
    src = read_sources(spark, source_dir)
    return extract.dependent_counts(src.person, src.dependents)

"""Profiling and data-quality jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civix.operators import extract, quality
from civix.sources.constraints import source_constraints as _constraints
from civix.sources.tables import read_sources, read_table


def dq_null_dob(spark: SparkSession, source_dir: str) -> DataFrame:
    """People whose mandatory date of birth is missing."""
    return quality.dq_null_dob(read_table(spark, source_dir, "person"))


def dq_unmapped_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Free-text gender values that do not map directly to a code."""
    return quality.dq_unmapped_gender(read_table(spark, source_dir, "person"))


def dq_suspect_nino(spark: SparkSession, source_dir: str) -> DataFrame:
    """NINOs that are sentinels or miss the standard pattern."""
    return quality.dq_suspect_nino(read_table(spark, source_dir, "person"))


def dq_money_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every arrears row with the whole-pound money the store keeps."""
    return quality.dq_money_scale(read_table(spark, source_dir, "arrears"))


def dq_address_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address rows with a missing line 1, a no-address sentinel or a missing postcode."""
    return quality.dq_address_quality(read_table(spark, source_dir, "address"))


def dq_null_upn(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with no usable UPN."""
    src = read_sources(spark, source_dir)
    return quality.dq_null_upn(src.person, src.address)


def dq_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person, which child tables have no row for them."""
    src = read_sources(spark, source_dir)
    return quality.dq_coverage(src.person, src.address, src.arrears, src.case_notes)


def dq_id_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address UPNs equal to another person's person_id."""
    src = read_sources(spark, source_dir)
    return quality.dq_id_overlap(src.person, src.address)


def dq_duplicate_upn(spark: SparkSession, source_dir: str) -> DataFrame:
    """UPNs on more than one extract row."""
    src = read_sources(spark, source_dir)
    return quality.dq_duplicate_upn(extract.person_extract(src, use_address_upn=True, sort=False))


def dq_note_hazards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case notes holding line breaks, tabs, delimiters, quotes, e-mails, phones or excess length."""
    return quality.dq_note_hazards(read_table(spark, source_dir, "case_notes"))


def case_notes_redacted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case notes without e-mail addresses and phone numbers, for clients who keep personal details out of the export."""
    return quality.case_notes_redacted(read_table(spark, source_dir, "case_notes"))


def dq_postcode_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, unspaced or malformed postcodes."""
    return quality.dq_postcode_format(read_table(spark, source_dir, "address"))


def dq_precision_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money lost or added by the whole-pound store, per money column."""
    return quality.dq_precision_loss(read_table(spark, source_dir, "arrears"))


def dq_type_hazards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates of birth with a time of day and non-ASCII text, counted."""
    return quality.dq_type_hazards(read_sources(spark, source_dir))


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the seven source profiling reports."""
    return quality.profile_sources(read_sources(spark, source_dir))


PROFILED_TABLES = ("person", "address", "arrears", "case_notes", "dependents", "changes", "history",
                   "registrations", "areas", "value_sets")


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of every table: rows, nulls, approximate distinct values, longest text."""
    return quality.profile_columns({t: read_table(spark, source_dir, t) for t in PROFILED_TABLES})


def source_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, reference, NULL and length violations of the five raw tables."""
    return _constraints(read_sources(spark, source_dir))


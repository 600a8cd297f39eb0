"""Delivery jobs: render, write, read back and check the pipe-delimited file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civix import spec
from civix.functions.session import work_dir
from civix.operators import delivery, extract
from civix.sources.load import load_sources, read_typed
from civix.sources.tables import read_sources

DEFAULT_CONFIG = spec.ExtractConfig(prefix="MyOrg", tag="EXTRACTV3", period=dt.date(2024, 6, 30))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir)
    return delivery.render_lines(extract.person_extract(src, use_address_upn=True, sort=False))


def render_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each extract row as one pipe-delimited line with the file's quoting."""
    return _lines(spark, source_dir)


def render_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery file's numbered lines: header, then data by UPN text and line."""
    return delivery.render_file(_lines(spark, source_dir))


def _written_file(spark: SparkSession, source_dir: str, cfg: spec.ExtractConfig = DEFAULT_CONFIG):
    out = work_dir(spark, "delivery")
    manifest = delivery.write_extract(_lines(spark, source_dir), out, cfg.file_name())
    return f"{out}/{cfg.file_name()}", manifest


def write_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the delivery file under its period name and return its manifest."""
    return _written_file(spark, source_dir)[1]


def validate_structure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the delivery file, read it back and check its structure."""
    path, _ = _written_file(spark, source_dir)
    return delivery.validate_structure(spark, path)


def validate_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the delivery file, parse it and check its field rules."""
    path, _ = _written_file(spark, source_dir)
    return delivery.validate_fields(delivery.parse_file(spark, path))


def reconcile_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source against the delivered file plus rejects."""
    src = read_sources(spark, source_dir)
    path, _ = _written_file(spark, source_dir)
    totals = extract.control_totals(src.person, src.arrears, src.dependents)
    rejects = extract.reject_rows(src.person, src.address, use_address_upn=True)
    return delivery.reconcile_file(totals, delivery.parse_file(spark, path), rejects,
                                   src.person, src.arrears, src.dependents)


def source_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the five raw tables into typed tables (money in whole pounds) and report counts."""
    out = work_dir(spark, "source_load")
    report = load_sources(spark, source_dir, out)
    read_typed(spark, out)
    return report

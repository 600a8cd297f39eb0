"""Damaged files and odd values raise the check that is meant for them."""

import datetime as dt
import os
import tempfile

import pytest

from civix import spec
from civix.operators import delivery, quality
from civix.risk.drift import drift_ks
from civix.risk.features import feature_panel
from civix.streaming.incremental_extract import TARGET_COLUMNS, upsert_people


def _file(lines: list[bytes]) -> str:
    # A made-up delivery file, damaged on purpose.
    path = os.path.join(tempfile.mkdtemp(prefix="civix-damaged-"), "file.csv")
    with open(path, "wb") as f:
        f.write(b"\xef\xbb\xbf" + b"\n".join([spec.FILE_HEADER.encode(), *lines]) + b"\n")
    return path


def test_invalid_bytes_and_short_lines_are_counted(spark):
    path = _file([b"1|a|b|c|d|e|01/01/1950||||0|\xff", b"2|short"])
    checks = {r.check_name: r.n_failed for r in delivery.validate_structure(spark, path).collect()}
    assert checks["utf8"] == 1 and checks["field_count"] == 1 and checks["bom"] == checks["header"] == 0
    rules = delivery.validate_fields(delivery.parse_file(spark, path)).collect()
    assert {tuple(r)[0]: tuple(r)[1] for r in rules}["dob_present"] == 1


def test_distance_is_null_without_values_on_one_side(spark):
    some, none = [spark.createDataFrame([(1, v)], "person_id long, x double") for v in (1.0, None)]
    assert drift_ks(some, none, ["x"]).first().ks is None


def test_postcode_with_trailing_newline_is_listed(spark):
    rows = spark.createDataFrame([(1, "AB1 2CD\n"), (2, "AB1 2CD")], "person_id long, postcode string")
    assert [(r.person_id, r.issue) for r in quality.dq_postcode_format(rows).collect()] == [(1, "BAD_FORMAT")]


def test_a_new_period_keeps_the_earlier_one(spark):
    june, july = dt.date(2024, 6, 30), dt.date(2024, 7, 31)
    kinds = ", ".join(f"{c} {'date' if c == 'period' else 'long' if c == 'person_id' else 'string'}" for c in TARGET_COLUMNS)
    row = lambda period: tuple(period if c == "period" else 1 if c == "person_id" else "1" for c in TARGET_COLUMNS)
    old, new = [spark.createDataFrame([row(p)], kinds) for p in (june, july)]
    people = spark.createDataFrame([(1,)], "person_id long")
    assert sorted(r.period for r in upsert_people(old, people, new, july).collect()) == [june, july]
    assert upsert_people(new, people, new, july).count() == 1


def test_prediction_dates_inside_a_month_are_refused():
    with pytest.raises(ValueError, match="first day"):
        feature_panel(None, None, None, None, None, [dt.date(2023, 1, 15)])

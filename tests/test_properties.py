"""Laws of the extract and incremental jobs on the odd tables (nulls, repeats, orphans)."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from civix import spec
from civix.operators import extract, incremental
from civix.plans.extract_run import read_run_log, run_extract
from civix.sources.tables import SourceTables, read_sources, read_table
from row_compare import rows_of


def _src(spark, data_root):
    return read_sources(spark, os.path.join(data_root, "odd"))


def test_accepted_and_rejected_partition_the_join(spark, data_root):
    src = _src(spark, data_root)
    pa = src.person.alias("p").join(src.address.alias("a"), F.col("p.person_id") == F.col("a.person_id"), "left")
    for switch in (True, False):
        upn = F.col("a.upn") if switch else F.col("p.person_id")
        passing = pa.where(F.col("p.dob").isNotNull() & upn.isNotNull()).count()
        rejected = extract.reject_rows(src.person, src.address, switch).count()
        assert passing + rejected == pa.count()
        # Accepted people are exactly the passing ones; repeated arrears or note keys repeat their rows.
        accepted = extract.person_extract_with_id(src, switch).select("person_id").distinct().count()
        assert accepted == pa.where(F.col("p.dob").isNotNull() & upn.isNotNull()).select("p.person_id").distinct().count()
    std = extract.person_standardised(src)
    assert std.where(~F.col("gender").isin(*spec.GENDER_OUTPUT_CODES)).count() == 0
    kept = std.where(F.col("upn").isNotNull() & F.col("dob").isNotNull()).drop("person_id")
    assert rows_of(kept) == rows_of(extract.person_extract(src, sort=False))


def test_upsert_is_idempotent(spark, data_root):
    rows = incremental.without_shared_upns(extract.person_extract_with_id(_src(spark, data_root)))
    cols = ["period", *spec.EXTRACT_COLUMNS]
    target = rows.where(F.col("person_id") % 2 == 0).withColumn("period", F.lit(dt.date(2024, 6, 30))).select(*cols)
    batch = (rows.where(F.col("person_id") % 3 == 0).withColumn("case_notes", F.lit("updated"))
             .withColumn("period", F.lit(dt.date(2024, 6, 30))).select(*cols))
    once = incremental.delta_upsert(target, batch)
    twice = incremental.delta_upsert(once, batch)
    assert rows_of(once) == rows_of(twice)
    assert once.groupBy("upn", "period").count().where("count > 1").count() == 0


def test_change_feed_brings_an_old_extract_up_to_date(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    src = read_sources(spark, d)
    changes = read_table(spark, d, "changes")
    current = extract.person_extract_with_id(src)
    changed = changes.select("person_id").distinct()
    # An older extract: the current rows of unchanged people plus made-up stale rows for changed ones.
    stale = (current.join(changed, "person_id", "left_semi").withColumn("case_notes", F.lit("stale"))
             .unionByName(current.join(changed, "person_id", "left_anti")))
    feed = incremental.delta_change_feed(changes, src)
    refreshed = (stale.join(feed.select("person_id"), "person_id", "left_anti")
                 .unionByName(feed.where(F.col("op") == "upsert").drop("op")))
    assert rows_of(refreshed) == rows_of(current)


def test_monthly_run_is_repeatable(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="civix-run-")
    cfg = spec.ExtractConfig(period=dt.date(2024, 6, 30))
    first = run_extract(spark, d, f"{out}/a", cfg, "r1", f"{out}/log")
    m1 = first["manifest"].first()
    sha1, n_lines = m1["sha256"], m1["n_lines"]
    bytes1 = open(first["path"], "rb").read()
    again = run_extract(spark, d, f"{out}/a", cfg, "r1", f"{out}/log")
    assert again["manifest"].first()["sha256"] == sha1
    run_extract(spark, d, f"{out}/b", spec.ExtractConfig(period=dt.date(2024, 5, 31)), "r2", f"{out}/log")
    log = read_run_log(spark, f"{out}/log").collect()
    assert sorted(r.run_id for r in log) == ["r1", "r2"]
    assert open(again["path"], "rb").read() == bytes1
    lines = bytes1.split(b"\n")
    assert lines[0].startswith(spec.BYTE_ORDER_MARK) and lines[-1] == b""
    assert len(lines) - 1 == n_lines


def test_money_rounds_half_away_from_zero(spark):
    rows = [(1, "2.50", "-2.50", None), (2, "0.49", "-0.51", "7.00")]
    arrears = spark.createDataFrame(rows, "person_id bigint, a string, b string, c string").select(
        "person_id", *[F.col(c).cast(spec.SENT_MONEY_TYPE).alias(n) for c, n in zip("abc", spec.MONEY_COLUMNS)])
    src = SourceTables(person=spark.createDataFrame([(1, None, None, None, None, None, None, dt.datetime(1950, 1, 1)),
                                                     (2, None, None, None, None, None, None, dt.datetime(1950, 1, 1))],
                                                    spec.PERSON_SCHEMA),
                       address=spark.createDataFrame([(1, None, None, None, None, None, 11), (2, None, None, None, None, None, 12)],
                                                     spec.ADDRESS_SCHEMA),
                       arrears=arrears,
                       case_notes=spark.createDataFrame([], spec.CASE_NOTES_SCHEMA),
                       dependents=spark.createDataFrame([], spec.DEPENDENTS_SCHEMA))
    got = {r.upn: (str(r.arrears), str(r.credit)) for r in extract.person_extract(src).collect()}
    assert got == {"11": ("3.00", "-3.00"), "12": ("0.00", "-1.00")}
    t = extract.control_totals(src.person, src.arrears, src.dependents).first()
    assert str(t.total_arrears_source) == "3.00" and str(t.total_credit_source) == "-4.00"
    empty = extract.control_totals(src.person.limit(0), src.arrears.limit(0), src.dependents).first()
    assert empty.persons_in_source == 0 and empty.total_arrears_source is None

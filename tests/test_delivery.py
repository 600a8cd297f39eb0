import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from civix import spec
from civix.operators import delivery, extract
from sample import GOLDEN_BYTES, GOLDEN_SHA256, sample_tables


def _write(spark, src, cfg):
    out = tempfile.mkdtemp(prefix="civix-delivery-")
    lines = delivery.render_lines(extract.person_extract(src, cfg.use_address_upn, sort=False))
    manifest = delivery.write_extract(lines, out, cfg.file_name()).first()
    return os.path.join(out, cfg.file_name()), manifest


def test_sample_file_is_byte_exact(spark):
    cfg = spec.ExtractConfig(prefix="MyOrg", tag="EXTRACTV3", period=dt.date(2026, 6, 9))
    path, manifest = _write(spark, sample_tables(spark), cfg)
    data = open(path, "rb").read()
    assert os.path.basename(path) == "MyOrg_09062026_EXTRACTV3.csv"
    assert hashlib.sha256(data).hexdigest() == GOLDEN_SHA256
    assert len(data) == GOLDEN_BYTES
    assert manifest["sha256"] == GOLDEN_SHA256 and manifest["n_bytes"] == GOLDEN_BYTES
    assert manifest["n_lines"] == 3


def test_sample_reports(spark):
    src = sample_tables(spark)
    rejects = extract.reject_rows(src.person, src.address).collect()
    assert [(r.person_id, r.reject_reason) for r in rejects] == [(9012, "DOB missing (mandatory)")]
    t = extract.control_totals(src.person, src.arrears, src.dependents).first()
    assert (t.persons_in_source, t.persons_expected_in_extract, t.persons_rejected) == (3, 2, 1)
    assert str(t.total_arrears_source) == "1090.00" and str(t.total_credit_source) == "35.00"
    assert t.total_dependents_source == 3
    off = extract.person_extract(src, use_address_upn=False).select("upn").collect()
    assert [r.upn for r in off] == ["1234", "5678"]


def test_render_parse_round_trip_and_order(spark):
    # Made-up rows with every character the format has to protect.
    rows = [("9", 'say "hi"', "a|b", "x\r\ny"), ("12", "", None, '""'), ("123", "plain, comma", "é ß 日本", "|")]
    df = spark.createDataFrame(rows, "upn string, first_name string, surname string, case_notes string")
    for c in spec.EXTRACT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    lines = delivery.render_lines(df.select(*spec.EXTRACT_COLUMNS))
    numbered = delivery.render_file(lines).orderBy("line_no").collect()
    assert numbered[0].csv_line == spec.FILE_HEADER
    assert [r.csv_line.split("|")[0] for r in numbered[1:]] == ["12", "123", "9"]
    assert [r.line_no for r in numbered] == [1, 2, 3, 4]
    parsed = (lines.select(F.transform(delivery.split_fields(F.col("csv_line")), delivery.unquote).alias("f"))
              .select(F.col("f")[0].alias("upn"), F.col("f")[1].alias("first_name"), F.col("f")[3].alias("surname"),
                      F.col("f")[7].alias("case_notes"), F.size("f").alias("n")).collect())
    got = {r.upn: r for r in parsed}
    assert all(r.n == 12 for r in parsed)
    assert got["9"].first_name == 'say "hi"' and got["9"].surname == "a|b" and got["9"].case_notes == "x  y"
    assert got["12"].case_notes == '""' and got["123"].surname == "é ß 日本" and got["123"].case_notes == "|"


def test_structure_checks_catch_damage(spark):
    src = sample_tables(spark)
    cfg = spec.ExtractConfig(period=dt.date(2024, 6, 30))
    path, _ = _write(spark, src, cfg)
    clean = {r.check_name: r.n_failed for r in delivery.validate_structure(spark, path).collect()}
    assert set(clean.values()) == {0}
    data = open(path, "rb").read()
    damaged = os.path.join(tempfile.mkdtemp(prefix="civix-damaged-"), "damaged.csv")
    # Drop the byte-order mark, add a CR, an extra field, an unbalanced quote and no final LF.
    body = data[3:].replace(b"|M\n", b"|M|extra\n", 1).replace(b"Jones", b'Jo"nes', 1)
    open(damaged, "wb").write(body.replace(b"\n", b"\r\n", 1)[:-1])
    bad = {r.check_name: r.n_failed for r in delivery.validate_structure(spark, damaged).collect()}
    assert bad["bom"] == 1 and bad["stray_newline"] >= 2 and bad["field_count"] >= 1 and bad["quoting"] >= 1


def test_field_rules(spark):
    src = sample_tables(spark)
    path, _ = _write(spark, src, spec.ExtractConfig())
    rules = {r.rule: r.n_failed for r in delivery.validate_fields(delivery.parse_file(spark, path)).collect()}
    assert rules == {"dob_present": 0, "gender_code": 0, "money_numeric": 0, "upn_present": 0, "upn_unique": 0}

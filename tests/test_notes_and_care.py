"""Redacted notes, wider resident features, and identifiers that become shared between two incremental runs."""

import dataclasses
import datetime as dt
import os

from pyspark.sql import functions as F

from civix.functions.time import ntz
from civix.operators.quality import case_notes_redacted, dq_note_hazards
from civix.plans import extract_run
from civix.risk.matching import risk_person_match
from civix.risk.vulnerability import latest_frailty_score, living_alone
from civix.sources.tables import read_sources, read_table
from civix.streaming.incremental_extract import IncrementalExtract
from row_compare import rows_of

AS_OF = dt.date(2023, 1, 1)


def test_redacted_notes_hold_no_contacts_and_stay_as_they_are(spark):
    # Made-up contact details for this test.
    notes = ["call 0123 456 7890 or a.b@c.example.org.", "x@y.com@z.org 1 2 3 4 5 6 7 8 9", "1234567890@mail.org|0 1 2 3 4 5 6 7 8 9 \n", "", None, "7" * 50_000, "a@b.cc1x@d.ee"]
    want = [("call [phone] or [email].", 2), ("[email]@z.org 1 2 3 4 5 6 7 8 9", 1), ("[email]|[phone] \n", 2), ("", 0), (None, 0), ("[phone]", 1), ("[email][email]", 2)]
    once = case_notes_redacted(spark.createDataFrame(list(enumerate(notes)), "person_id long, case_notes string"))
    assert [(r.case_notes, r.n_masked) for r in once.orderBy("person_id").collect()] == want
    assert dq_note_hazards(once).where("has_email or has_phone").count() == 0
    assert rows_of(case_notes_redacted(once).select("person_id", "case_notes")) == rows_of(once.select("person_id", "case_notes"))


def test_later_records_change_no_vulnerability_feature(spark, data_root):
    history, registrations, person, address = (read_table(spark, os.path.join(data_root, "sf0.001"), n) for n in ("history", "registrations", "person", "address"))
    matches = risk_person_match(registrations, person, address)
    earlier = (F.col("event_ts") < ntz(AS_OF)) & (F.col("recorded_at") < ntz(AS_OF))
    assert rows_of(latest_frailty_score(history, AS_OF)) == rows_of(latest_frailty_score(history.where(earlier), AS_OF))
    known = registrations.where(F.col("registered_at") < ntz(AS_OF))
    assert rows_of(living_alone(matches, registrations, AS_OF)) == rows_of(living_alone(matches, known, AS_OF))


def test_rows_leave_the_target_while_their_upn_is_shared(spark, data_root, tmp_path):
    src, period = read_sources(spark, os.path.join(data_root, "sf0.001")), dt.date(2024, 6, 30)
    everyone = src.person.select("person_id")
    job = IncrementalExtract(src, str(tmp_path), period)
    job(everyone, 0)
    first = job.result(spark)
    before = rows_of(first)
    a, b = first.orderBy("person_id").select("person_id", "upn").take(2)
    # The second person is entered under the first one's UPN, and later corrected. Only they appear as changed.
    upn = F.when(F.col("person_id") == b.person_id, F.lit(int(a.upn))).otherwise(F.col("upn"))
    changed = everyone.where(F.col("person_id") == b.person_id)
    shared = IncrementalExtract(dataclasses.replace(src, address=src.address.withColumn("upn", upn)), str(tmp_path), period)
    shared(changed, 1)
    left = shared.result(spark)
    assert left.where(F.col("person_id").isin(a.person_id, b.person_id)).count() == 0 and left.count() == len(before) - 2
    job(changed, 2)
    assert rows_of(job.result(spark)) == before


def test_monthly_run_keeps_one_log_row_when_repeated(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        extract_run.extract_run(spark, d)
    log = extract_run.read_run_log(spark, extract_run.run_log_dir(spark, d)).collect()
    # A person with two address rows is delivered twice here, so the file does not balance with the source.
    assert [(r.run_id, r.status) for r in log] == [("20240630", "FAILED")]

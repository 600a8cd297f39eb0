"""Stored tables kept up to date, model explanations, the review queue and the merged resident record."""

import collections
import datetime as dt
import itertools
import math
import os
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from civix.functions import text
from civix.operators import delivered_target
from civix.operators.extract import person_extract_with_id
from civix.operators.incremental import without_shared_upns
from civix.risk import drift, explain, feature_table, matching, residents
from civix.sources.parts import PartedTable
from civix.sources.tables import read_sources, read_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def new_folder(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"civix-{name}-"), name)


def test_shapley_values_equal_enumeration_over_all_subsets():
    draw = np.random.default_rng(5)
    leaves = [explain.Leaf(float(draw.normal()), {int(f): (-math.inf, float(draw.random()), float(draw.random())) for f in draw.choice(4, size, replace=False)})
              for size in (0, 1, 2, 3, 4, 4)]
    rows = draw.random((6, 4))
    rows[0, 0] = leaves[1].path.get(0, (0, 0.5))[1]  # a value on the limit passes

    def worth(row, known):
        return sum(leaf.value * math.prod(float(low < row[f] <= high) if f in known else share for f, (low, high, share) in leaf.path.items()) for leaf in leaves)

    want = np.zeros(rows.shape)
    for i, row in enumerate(rows):
        for order in itertools.permutations(range(4)):
            for at, f in enumerate(order):
                want[i, f] += (worth(row, order[:at + 1]) - worth(row, order[:at])) / math.factorial(4)
    assert np.allclose(explain.shapley_values(leaves, rows), want)


def test_refreshed_features_equal_a_fresh_build(spark, folder):
    tables = {n: read_table(spark, folder, n) for n in ("person", "history", "address", "areas", "value_sets")}
    start, first, second = dt.date(2022, 6, 1), dt.date(2023, 12, 1), dt.date(2024, 2, 1)
    stored, fresh = (PartedTable(spark, new_folder("features"), feature_table.SCHEMA, F.col("as_of")) for _ in range(2))
    feature_table.build(stored, tables, start, first)
    before, old = stored.version(), stored.read().cache()
    assert old.where("label is null").count() and not old.where(F.col("label").isNull() & (F.col("as_of") <= "2022-12-01")).count()
    feature_table.refresh(stored, tables, second)
    feature_table.build(fresh, tables, start, second)
    assert collected(stored.read()) == collected(fresh.read())
    report = {r.as_of: r for r in feature_table.changes(stored, before).collect()}
    assert report[second].n_added == report[second].n_rows > 0 and report[dt.date(2023, 2, 1)].n_matured == report[dt.date(2023, 2, 1)].n_rows
    version = stored.version()
    feature_table.refresh(stored, tables, second)
    assert stored.version() == version and collected(stored.read(before)) == collected(old)


def test_target_follows_its_source(spark, folder):
    src = read_sources(spark, folder)
    target = delivered_target.delivered_target(spark, new_folder("target"), src, parts=16)
    delivered_target.update(target, src, 1)
    first = {r.upn: r for r in target.read().collect()}
    shared, other = sorted(r.upn for r in first.values())[:2]
    moved = src.address.where(F.col("upn") == int(shared)).withColumn("person_id", F.lit(first[other].person_id))
    changed = replace(src, address=src.address.unionByName(moved))
    broken = replace(src, person=src.person.withColumn("dob", F.lit("2001-01-01 00:00:00").cast("timestamp_ntz")).withColumn("gender", F.lit(None).cast("string")))

    version = target.version()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(delivered_target, "validate", lambda rows: (_ for _ in ()).throw(delivered_target.InvalidDelivery("made up")))
        delivered_target.update(target, broken, 2)
    assert target.version() == version and {r.upn: r for r in target.read().collect()} == first

    touched = delivered_target.update(target, changed, 2)
    assert 0 < len(touched) < 16
    want = {r.upn: tuple(r) for r in without_shared_upns(person_extract_with_id(changed)).select(*delivered_target._FIELDS).collect()}
    now = {r.upn: r for r in target.read().collect()}
    assert {u: tuple(r)[:-1] for u, r in now.items()} == want and shared not in now
    assert all(r.last_run == (1 if u in first and tuple(first[u])[:-1] == tuple(r)[:-1] else 2) for u, r in now.items())
    assert delivered_target.update(target, changed, 3) == set()


def test_rows_that_break_a_rule_are_refused(spark, data_root):
    rows = spark.createDataFrame([("1", "01/01/1950", "M"), ("1", "01/01/1950", "F")], "upn string, dob string, gender string")
    with pytest.raises(delivered_target.InvalidDelivery):
        delivered_target.validate(rows)
    delivered_target.validate(rows.limit(1))


def identities(spark, folder):
    return [read_table(spark, folder, n) for n in ("registrations", "person", "address")]


def known(r):
    """Comparable identity fields of a person or registration row."""
    nino = (r["nino"] or "").replace(" ", "").upper()
    return [nino if r["valid"] else None, (r["first_name"] or "").strip(" ").upper() or None, (r["surname"] or "").strip(" ").upper() or None, r["dob"] and r["dob"].date()]


def test_review_queue_equals_brute_force(spark, folder):
    registrations, person, address = identities(spark, folder)
    valid = text.nino_is_valid("nino").alias("valid")
    homes = collections.defaultdict(set)
    for r in address.collect():
        homes[r.person_id].add((r.postcode or "").replace(" ", "").upper())
    unmatched = {r.record_id for r in matching.risk_person_match(registrations, person, address).where("person_id is null").collect()}
    people = [(r.person_id, known(r), homes[r.person_id] - {""}) for r in person.select("*", valid).collect()]
    want = []
    for r in registrations.select("*", valid).collect():
        if r.record_id in unmatched:
            mine, postcode = known(r), (r.postcode or "").replace(" ", "").upper()
            for person_id, theirs, postcodes in people:
                same = [a is not None and a == b for a, b in zip(mine, theirs)] + [postcode in postcodes]
                if sum(same) >= 3:
                    want.append((r.record_id, person_id, sum(same), *same))
    assert collected(residents.match_review_queue(registrations, person, address)) == sorted(want, key=repr)


def test_resident_record_takes_the_first_known_value(spark, folder):
    registrations, person, address = identities(spark, folder)
    valid = text.nino_is_valid("nino").alias("valid")
    people = {r.person_id: r for r in person.select("*", valid, text.std_gender("gender").alias("sex")).collect()}
    records = {r.record_id: r for r in registrations.select("*", valid).collect()}
    members = collections.defaultdict(list)
    for r in matching.resident_clusters(registrations, person, address).collect():
        members[r.cluster_id].append((r.node_type, r.node_id))
    want = []
    for cluster, nodes in members.items():
        mine = sorted(i for t, i in nodes if t == "person")
        theirs = sorted((i for t, i in nodes if t == "record"), key=lambda i: (records[i].registered_at, i), reverse=True)
        rows = [(known(people[i]), people[i].sex, None, None) for i in mine] + [(known(records[i]), records[i].sex, records[i].ethnicity, records[i].lives_alone) for i in theirs]

        def first(values):
            return next((v for v in values if v is not None), None)

        want.append((cluster, bool(mine), len(mine), len(theirs), first(k[1] for k, *_ in rows), first(k[2] for k, *_ in rows), first(k[0] for k, *_ in rows),
                     first(k[3] for k, *_ in rows), first(s if s in ("M", "F") else None for _, s, _, _ in rows), first(e if e != "Z" else None for _, _, e, _ in rows),
                     first(a for *_, a in rows), len({k[3] for k, *_ in rows} - {None}) > 1))
    found = residents.resident_record(registrations, person, address).select(
        "cluster_id", "in_person", "n_persons", "n_records", "first_name", "surname", "nino", "dob", "sex", "ethnicity", "lives_alone", "dob_conflict")
    assert collected(found) == sorted(want, key=repr)


def test_drift_against_an_empty_month_has_no_null_shift(spark):
    rows = spark.createDataFrame([(1.0,), (2.0,), (None,)], "x double")
    for base, current in ((rows, rows.limit(0)), (rows.limit(0), rows)):
        found = drift.drift_psi(base, current, ("x",)).first()
        assert found.psi >= 0 and found.null_shift is None

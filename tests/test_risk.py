"""Risk jobs checked against brute force on small made-up rows and on the sample tables."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civix import spec
from civix.functions.ordering import with_group_running_sums, with_row_number, with_running_sums
from civix.risk import drift, matching, reports
from civix.risk import features as fe
from civix.risk import history as hist
from civix.sources.tables import read_table

AS_OF = dt.date(2023, 1, 1)


def _tables(spark, data_root, folder="sf0.01"):
    d = os.path.join(data_root, folder)
    return {n: read_table(spark, d, n) for n in ("person", "history", "address", "areas", "value_sets",
                                                  "registrations")}


def _panel(t, dates):
    return fe.feature_panel(t["person"], t["history"], t["address"], t["areas"], t["value_sets"], dates)


def test_many_dates_equal_one_date_at_a_time(spark, data_root):
    t = _tables(spark, data_root, "odd")
    dates = [dt.date(2021, 6, 1), dt.date(2022, 1, 1), dt.date(2023, 1, 1)]
    together = _panel(t, dates)
    cols = sorted(together.columns)
    for d in dates:
        alone = _panel(t, [d]).select(*cols).collect()
        same = together.where(F.col("as_of") == F.lit(d)).select(*cols).collect()
        assert sorted(map(tuple, alone), key=repr) == sorted(map(tuple, same), key=repr)


def test_late_recorded_events_never_change_features(spark, data_root):
    t = _tables(spark, data_root)
    base = _panel(t, [AS_OF]).drop("label")
    # Made-up events: recorded after the prediction date, so invisible to its features.
    late = (t["history"].limit(500)
            .withColumn("event_id", F.col("event_id") + F.lit(10 ** 12))
            .withColumn("recorded_at", F.lit(dt.datetime(2023, 3, 1)).cast("timestamp_ntz")))
    t2 = dict(t, history=t["history"].unionByName(late))
    changed = _panel(t2, [AS_OF]).drop("label")
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(map(tuple, changed.collect()), key=repr)


def test_age_on_leap_day_birthdays(spark):
    df = spark.createDataFrame([(1, dt.datetime(1956, 2, 29)), (2, dt.datetime(1958, 3, 1))], "person_id bigint, dob timestamp_ntz")
    got = {r.person_id: r.age for r in fe.cohort(df, [dt.date(2023, 2, 28), dt.date(2023, 3, 1)], min_age=0)
           .where(F.col("as_of") == F.lit(dt.date(2023, 2, 28))).collect()}
    assert got == {1: 66, 2: 64}
    on_first = fe.cohort(df, [dt.date(2023, 3, 1)], min_age=0).collect()
    assert {r.person_id: r.age for r in on_first} == {1: 67, 2: 65}


def test_ordering_helpers_match_python(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", "c"]), rnd.randint(0, 5), rnd.randint(-3, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, g string, k int, v int")
    numbered = {r.id: r.rn for r in with_row_number(df, [F.col("k").desc(), "id"], "rn").collect()}
    expect = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])))}
    assert numbered == expect
    run = {r.id: r.s for r in with_running_sums(df, ["k", "id"], {"s": "v"}).collect()}
    acc, exp_run = 0, {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        acc += r[3]
        exp_run[r[0]] = acc
    assert run == exp_run
    grp = {r.id: r.s for r in with_group_running_sums(df, "g", ["k", "id"], {"s": "v"}).collect()}
    exp_grp, accs = {}, {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        accs[r[1]] = accs.get(r[1], 0) + r[3]
        exp_grp[r[0]] = accs[r[1]]
    assert grp == exp_grp


def _scores(spark, rows):
    return spark.createDataFrame(rows, "person_id bigint, score double, label int")


def _ap(rows):
    rows = [r for r in rows if r[2] is not None]
    pos = sum(r[2] for r in rows)
    if not pos:
        return None
    total, prev_r = 0.0, 0.0
    for t in sorted({r[1] for r in rows}, reverse=True):
        sel = [r for r in rows if r[1] >= t]
        p, rec = sum(r[2] for r in sel) / len(sel), sum(r[2] for r in sel) / pos
        total += (rec - prev_r) * p
        prev_r = rec
    return total


def test_drift_matches_brute_force(spark):
    rnd = random.Random(11)
    base_v = [rnd.choice([None, 0, 1, 1, 2, 3, 5, 8]) for _ in range(200)]
    curr_v = [rnd.choice([None, None, 0, 1, 2, 2, 3, 9]) for _ in range(150)]
    base = spark.createDataFrame([(None if v is None else float(v),) for v in base_v], "x double")
    curr = spark.createDataFrame([(None if v is None else float(v),) for v in curr_v], "x double")
    ks = drift.drift_ks(base, curr, ("x",)).first()
    bn, cn = [v for v in base_v if v is not None], [v for v in curr_v if v is not None]
    grid = sorted(set(bn) | set(cn))
    expect = max(abs(sum(b <= v for b in bn) / len(bn) - sum(c <= v for c in cn) / len(cn)) for v in grid)
    assert ks.ks == pytest.approx(expect) and ks.n_base == len(bn)
    s = sorted(bn)
    edges = sorted({s[math.ceil(p * len(s)) - 1] for p in drift.DECILES})
    n_bins = len(edges) + 2

    def share(vals):
        counts = [0] * (len(edges) + 1)
        nulls = 0
        for v in vals:
            if v is None:
                nulls += 1
            else:
                counts[sum(e < v for e in edges)] += 1
        return [(c + 0.5) / (len(vals) + 0.5 * n_bins) for c in counts + [nulls]], nulls / len(vals)

    (p, pn), (q, qn) = share(base_v), share(curr_v)
    psi = drift.drift_psi(base, curr, ("x",)).first()
    assert psi.psi == pytest.approx(sum((b - a) * math.log(b / a) for a, b in zip(p, q)))
    assert psi.null_shift == pytest.approx(qn - pn)


def test_quantiles_within_rank_error(spark, data_root):
    panel = _panel(_tables(spark, data_root), [AS_OF])
    got = drift.feature_quantiles_approx(panel, ("n_medications_12m",)).collect()
    vals = sorted(r[0] for r in panel.select("n_medications_12m").collect())
    n = len(vals)
    for r in got:
        lo, hi = np.searchsorted(vals, r.value, "left") + 1, np.searchsorted(vals, r.value, "right")
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_correlation_matches_numpy(spark, data_root):
    panel = _panel(_tables(spark, data_root), [AS_OF])
    cols = ("falls_12m", "care_hours_latest", "n_conditions")
    got = {(r.a, r.b): (r.n, r.r) for r in reports.risk_correlation(panel, cols).collect()}
    data = panel.select(*cols).toPandas()
    for (a, b), (n, r) in got.items():
        sub = data[[a, b]].dropna()
        assert n == len(sub)
        assert r == pytest.approx(float(np.corrcoef(sub[a], sub[b])[0, 1]))


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return groups


def test_clusters_match_union_find(spark, data_root):
    t = _tables(spark, data_root)
    got = matching.resident_clusters(t["registrations"], t["person"], t["address"]).collect()
    persons = t["person"].select("person_id", "nino").collect()
    recs = t["registrations"].select("record_id", "nino").collect()
    links = matching.risk_person_match(t["registrations"], t["person"], t["address"]).collect()
    nodes = [("p", r.person_id) for r in persons] + [("r", r.record_id) for r in recs]
    edges = [(("r", m.record_id), ("p", m.person_id)) for m in links if m.person_id is not None]
    import re
    for kind, rows, key in (("p", persons, "person_id"), ("r", recs, "record_id")):
        by = {}
        for r in rows:
            n = (r.nino or "").replace(" ", "").upper()
            if re.fullmatch(r"[A-Z]{2}[0-9]{6}[A-D]", n):
                by.setdefault(n, []).append((kind, r[key]))
        for members in by.values():
            edges += [(members[0], m) for m in members[1:]]
    expect = {}
    for members in _components(nodes, edges).values():
        ps = [i for k, i in members if k == "p"]
        cid = min(ps) if ps else min(i for _, i in members)
        for k, i in members:
            expect[("person" if k == "p" else "record", i)] = (cid, len(members))
    assert {(r.node_type, r.node_id): (r.cluster_id, r.cluster_size) for r in got} == expect


def test_care_order_key_sorts_like_time_then_id(spark):
    rows = [(dt.datetime(1965, 3, 1, 12), 5), (dt.datetime(1965, 3, 1, 12), -7), (dt.datetime(2024, 1, 1), 2 ** 62),
            (dt.datetime(2024, 1, 1), 3), (dt.datetime(2024, 1, 1, 0, 0, 0, 1), -(2 ** 62)),
            (dt.datetime(2024, 3, 10, 2, 30), 1), (dt.datetime(2024, 3, 10, 3, 10), 1)]
    df = spark.createDataFrame(rows, "event_ts timestamp_ntz, event_id bigint")
    keyed = df.select("event_ts", "event_id", fe.care_order_key(F.col("event_ts"), F.col("event_id")).alias("k"))
    tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone with a DST gap at 02:00-03:00 on 2024-03-10 must not change the order.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [(r.event_ts, r.event_id) for r in keyed.orderBy("k").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
    assert got == sorted(rows)


def test_clusters_on_a_long_chain(spark):
    # Made-up people and records: each record matches one person by NINO, and odd/even pairs of
    # records share a second NINO, so components mix match edges and record-record NINO edges.
    persons = [(i, f"Sn{i}", f"AB{i:06d}C", dt.datetime(1950, 1, 1)) for i in range(1, 21)]
    person = spark.createDataFrame([(p, None, None, None, s, n, None, d) for p, s, n, d in persons], spec.PERSON_SCHEMA)
    address = spark.createDataFrame([], "person_id bigint, line_1 string, line_2 string, line_3 string, line_4 string, postcode string, upn bigint")
    recs = []
    for i in range(1, 21):
        recs.append((1000 + 2 * i, "gp", f"AB{i:06d}C", None, f"Sn{i}", None, None, "F", None, None, dt.datetime(2020, 1, 1)))
        recs.append((1001 + 2 * i, "gp", f"CD{i:06d}A" if i % 2 else f"CD{i - 1:06d}A", None, "X", None, None, "F", None, None,
                     dt.datetime(2020, 1, 1)))
    registrations = spark.createDataFrame(recs, "record_id bigint, source_system string, nino string, first_name string, surname string, dob timestamp_ntz, postcode string, sex string, ethnicity string, lives_alone boolean, registered_at timestamp_ntz")
    got = {(r.node_type, r.node_id): (r.cluster_id, r.cluster_size)
           for r in matching.resident_clusters(registrations, person, address).collect()}
    assert got[("person", 1)] == (1, 2) and got[("record", 1002)] == (1, 2)
    assert got[("record", 1003)] == got[("record", 1005)]
    assert got[("record", 1003)][1] == 2 and got[("record", 1003)][0] == 1003


def test_label_cut_off_ignores_outcomes_recorded_later(spark, data_root):
    t = _tables(spark, data_root)
    cut = dt.date(2023, 6, 1)
    dates = [dt.date(2022, 1, 1), dt.date(2022, 6, 1)]
    full = fe.feature_panel(t["person"], t["history"], t["address"], t["areas"], t["value_sets"], dates)
    known = fe.feature_panel(t["person"], t["history"], t["address"], t["areas"], t["value_sets"], dates,
                             label_recorded_before=cut)
    # Made-up outcome events recorded after the cut-off must not change the restricted labels.
    late = (t["history"].where(F.col("kind") == "fall").limit(200)
            .withColumn("event_id", F.col("event_id") + F.lit(10 ** 12))
            .withColumn("event_ts", F.lit("2022-03-01 10:00:00").cast("timestamp_ntz"))
            .withColumn("recorded_at", F.lit("2024-01-01 10:00:00").cast("timestamp_ntz")))
    known_late = fe.feature_panel(t["person"], t["history"].unionByName(late), t["address"], t["areas"],
                                  t["value_sets"], dates, label_recorded_before=cut)
    key = ["person_id", "as_of", "label"]
    assert sorted(map(tuple, known.select(*key).collect())) == sorted(map(tuple, known_late.select(*key).collect()))
    f = {(r.person_id, r.as_of): r.label for r in full.select(*key).collect()}
    assert all(r.label <= f[(r.person_id, r.as_of)] for r in known.select(*key).collect())


def test_latest_known_ethnicity_of_linked_records(spark):
    # Made-up registrations: person 1's latest is unknown, person 2's two latest share a time, person 3 has none known.
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    registrations = spark.createDataFrame(
        [(1, "A", early), (2, "B", late), (3, "Z", dt.datetime(2022, 1, 1)), (4, "C", late), (5, "D", late), (6, None, late), (7, "E", late),
         (8, "A", None)], "record_id long, ethnicity string, registered_at timestamp_ntz")
    matches = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 3), (7, None), (8, 4)], "record_id long, person_id long")
    got = {r.person_id: r.ethnicity for r in matching.known_ethnicity(matches, registrations).collect()}
    assert got == {1: "B", 2: "D", 4: "A"}


def test_late_outcomes_never_broadcast_the_cohort(spark):
    # Made-up events: an outcome recorded late for a person of 65 from 2023-06-15 on, and for one who is younger.
    late = dt.datetime(2024, 1, 2)
    history = spark.createDataFrame([(i, i, dt.datetime(2023, 8, 5), late, "fall", None, None, "gp") for i in (1, 2)], spec.HISTORY_SCHEMA)
    person = spark.createDataFrame([(1, dt.datetime(1958, 6, 15)), (2, dt.datetime(1990, 1, 1))], "person_id bigint, dob timestamp_ntz")
    got = hist.history_late_reprocess(history, person, fe.month_starts(dt.date(2021, 1, 1), dt.date(2023, 12, 1)), dt.datetime(2024, 1, 1))
    assert sorted(map(tuple, got.collect())) == [(1, dt.date(2023, 7, 1), 1), (1, dt.date(2023, 8, 1), 1)]
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def test_partitions_of_the_panel_follow_the_events(spark, data_root, monkeypatch):
    t = _tables(spark, data_root, "sf0.001")
    dates = [dt.date(2022, 12, 1), AS_OF]
    expected = sorted(map(str, _panel(t, dates).collect()))
    monkeypatch.setattr(fe, "EVENTS_PER_TASK", 100)
    n = fe.tasks_for(t["history"])
    assert n >= t["history"].count() / 100
    assert fe.clean_events(t["history"]).rdd.getNumPartitions() == n
    assert sorted(map(str, _panel(t, dates).collect())) == expected


def test_events_are_counted_in_as_many_tasks_as_asked(spark, data_root):
    events = fe.clean_events(_tables(spark, data_root)["history"])
    n = int(spark.conf.get("spark.sql.shuffle.partitions")) + 15
    assert fe._event_deltas(events, n).rdd.getNumPartitions() == n


def test_medicines_over_more_dates_than_one_long_flags(spark, data_root):
    t = _tables(spark, data_root, "sf0.001")
    dates = fe.month_starts(dt.date(2019, 1, 1), dt.date(2024, 12, 1))
    columns = ["person_id", "n_medications_12m", "acb_score"]
    every = _panel(t, dates)
    for d in (dates[0], dates[62], dates[63], dates[-1]):
        one = _panel(t, [d]).select(columns).collect()
        assert sorted(every.where(F.col("as_of") == F.lit(d)).select(columns).collect()) == sorted(one)


def test_a_month_takes_effect_at_the_next_date_by_one_lookup(spark):
    dates = [d for d in fe.month_starts(dt.date(2020, 3, 1), dt.date(2024, 1, 1)) if d != dt.date(2022, 5, 1)]
    months = fe.month_starts(dt.date(2019, 12, 1), dt.date(2024, 3, 1))
    found = fe._date_from(F.col("month"), dates)
    rows = spark.createDataFrame([(m,) for m in [*months, None]], "month date").select("month", found.alias("date")).collect()
    assert {r.month: r.date for r in rows} == {m: min((d for d in dates if d >= m), default=None) for m in months} | {None: None}
    assert str(found).count("WHEN") == str(fe._date_from(F.col("month"), dates[:1])).count("WHEN")

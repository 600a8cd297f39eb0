"""Point-in-time cohort, features and outcome labels for monthly prediction dates.

Prediction dates (``as_of``) are first days of months. An event feeds the
features of ``as_of`` only when both its ``event_ts`` and ``recorded_at`` are
before it, so it becomes *available* at the first month start after both.
Every feature is a count, a distinct count or a latest value over a window of
whole months, which lets the job avoid joining events to every prediction date:

1. each (deduplicated) event emits a few signed *delta* rows: +1 in the month it
   enters a window and -1 in the month it leaves (distinct codes are first reduced
   to the prediction dates they count for). Events are counted per person and month
   before that, so a person with millions of events gives few of these rows;
2. a delta takes effect at the first prediction date from its month on, and deltas and
   cohort rows are summed to one row per (person_id, prediction date);
3. a window per person, ordered by date, turns deltas into running totals, and
   the cohort rows pick them up.

Work grows with the events once, not with events times prediction dates. The number of
partitions follows the number of events, so a task's memory stays the same at any size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civix.functions.time import ntz
from civix.functions import text
from civix.functions.session import cut_lineage

KNOWN_KINDS = ("condition", "medication", "consultation", "admission", "ae_visit", "fall",
               "care_hours", "care_package", "assessment")
ESCALATION_CODES = ("NEW", "INCREASE")
LABEL_HORIZON_MONTHS = 12
COHORT_AGE = 65
DATA_END = dt.date(2025, 1, 1)

FEATURE_COLUMNS = ("n_conditions", "n_ltc", "n_medications_12m", "acb_score", "admissions_6m", "admissions_12m",
                   "ae_visits_6m", "ae_visits_12m", "falls_6m", "falls_12m", "care_hours_latest",
                   "deprivation_decile")


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first`` to ``last`` inclusive."""
    out, d = [], dt.date(first.year, first.month, 1)
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def age_at(dob: Column, as_of: Column) -> Column:
    """Completed years at ``as_of``; a 29 February birthday is reached on 1 March in common years."""
    b = dob.cast("date")
    before_birthday = ((F.month(as_of) < F.month(b))
                       | ((F.month(as_of) == F.month(b)) & (F.dayofmonth(as_of) < F.dayofmonth(b))))
    return (F.year(as_of) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def cohort(person: DataFrame, as_of_dates: Sequence[dt.date], min_age: int = COHORT_AGE) -> DataFrame:
    """(person_id, as_of, age) for every person aged ``min_age`` or over at each date."""
    dates = F.array(*[F.lit(d) for d in as_of_dates])
    rows = (person.where(F.col("dob").isNotNull())
            .select("person_id", "dob", F.explode(dates).alias("as_of")))
    return (rows.select("person_id", "as_of", age_at(F.col("dob"), F.col("as_of")).alias("age"))
            .where(F.col("age") >= min_age))


# Events per task: about 40 MB of them in memory.
EVENTS_PER_TASK = 250_000


def tasks_for(events: DataFrame) -> int:
    """Number of partitions that keeps a task's share of ``events`` the same at any size."""
    return max(events.sparkSession.sparkContext.defaultParallelism, -(-events.count() // EVENTS_PER_TASK))


def clean_events(history: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """History with repeated events dropped, kind normalised and the month columns added.

    Rows equal in event_id are copies, so dropping repeated whole rows drops
    repeated event_ids. Rows are hash-partitioned on event_id first: copies are
    rare, so a map-side partial aggregate would save nothing, and the hot person's
    rows spread over all tasks.
    ``month``: first day of the event's month. ``avail``: the first month start
    after both event_ts and recorded_at, from which on the event is visible.
    """
    cols = [f.name for f in history.schema.fields if f.name in
            ("event_id", "person_id", "event_ts", "recorded_at", "kind", "code", "value", "source")]
    h = history.select(*cols).repartition(n_tasks or tasks_for(history), "event_id").dropDuplicates()
    seen = F.greatest(F.col("event_ts"), F.col("recorded_at")).cast("date")
    return h.select(
        "event_id", "person_id", "event_ts", "recorded_at", text.norm_kind("kind").alias("kind"), "code", "value",
        "source",
        F.trunc(F.col("event_ts").cast("date"), "month").alias("month"),
        F.add_months(F.trunc(seen, "month"), 1).alias("avail"))


def code_weights(value_sets: DataFrame) -> DataFrame:
    """Per code: whether it is a long-term condition or a frailty deficit, and its anticholinergic weight."""
    vs = value_sets
    return vs.groupBy("code").agg(
        F.max(F.col("set_name") == "long_term_condition").alias("is_ltc"),
        F.max(F.col("set_name") == "frailty_deficit").alias("is_deficit"),
        F.max(F.when(F.col("set_name") == "anticholinergic", F.col("weight"))).alias("acb_weight"))


def n_frailty_deficits(value_sets: DataFrame) -> Column:
    """Number of distinct codes in the frailty-deficit set, as a literal computed once."""
    n = value_sets.where(F.col("set_name") == "frailty_deficit").select("code").distinct().count()
    return F.lit(n)


def person_areas(address: DataFrame, areas: DataFrame) -> DataFrame:
    """Per person: the smallest deprivation decile among their postcode districts, and its region.

    Ties on decile take the smallest region_code.
    """
    districts = address.select("person_id", text.postcode_district("postcode").alias("district"))
    best = (districts.join(areas, "district")
            .groupBy("person_id")
            .agg(F.min(F.struct("deprivation_decile", "region_code")).alias("b")))
    return best.select("person_id", F.col("b.deprivation_decile").alias("deprivation_decile"),
                       F.col("b.region_code").alias("region_code"))


# Delta measures, all summed and then run forward per person.
_DELTAS = ("adm6", "adm12", "ae6", "ae12", "fall6", "fall12", "cons12", "cons12_m", "esc6", "gp_any", "label",
           "n_cond", "n_ltc", "n_def", "med12", "acb12")


def _month_no(d: Column) -> Column:
    return (F.year(d) * 12 + F.month(d) - 1).cast("long")


_CARE_KEY = "decimal(38,0)"


def care_order_key(event_ts: Column, event_id: Column) -> Column:
    """One decimal that orders events by event_ts, then event_id (any bigint).

    Microseconds times 10^20 plus the id shifted to be positive: monotone in both,
    and a fixed-width value, so the latest event is a plain hash-aggregated max_by.
    """
    # Wall-clock microseconds since 1970 without any time zone, so DST never reorders events.
    epoch = ntz(dt.datetime(1970, 1, 1))
    micros = F.timestamp_diff("MICROSECOND", epoch, event_ts).cast(_CARE_KEY)
    return (micros * F.lit(Decimal(10 ** 20)).cast(_CARE_KEY)
            + (event_id.cast(_CARE_KEY) + F.lit(Decimal(10 ** 19)).cast(_CARE_KEY))).cast(_CARE_KEY)


def _delta_row(month: Column, care_key: Column | None = None, care_value: Column | None = None,
               **values: Column) -> Column:
    fields = [month.alias("month")]
    for name in _DELTAS:
        v = values.get(name)
        fields.append((v if v is not None else F.lit(0)).cast("double" if name == "acb12" else "long").alias(name))
    fields.append((care_key if care_key is not None else F.lit(None)).cast(_CARE_KEY).alias("care_key"))
    fields.append((care_value if care_value is not None else F.lit(None)).cast("double").alias("care_value"))
    return F.struct(*fields)


def _event_deltas(events: DataFrame, n_tasks: int, label_recorded_before: dt.date | None = None) -> DataFrame:
    """Window counts and labels as signed delta rows.

    Events are first counted per (person, month, visible-from month, kind class), so a
    person with many events per month yields few cells; each cell then emits up to five
    delta rows weighted by its count. Most cells hold one event, so counting needs about as
    much memory as the events themselves, and they are dealt to ``n_tasks`` tasks for it.
    """
    s = F.greatest(F.col("avail"), F.add_months(F.col("month"), 1))
    kind, code = F.col("kind"), F.col("code")
    esc = (kind == "care_package") & code.isin(*ESCALATION_CODES)
    lab = (kind == "fall") | ((kind == "admission") & (code == "EM")) | esc
    if label_recorded_before is not None:
        # Outcomes known by a cut-off only: an event recorded later does not label anything.
        lab = lab & (F.col("recorded_at") < ntz(label_recorded_before))
    cls = (F.when(kind == "admission", "adm").when(kind == "ae_visit", "ae").when(kind == "fall", "fall")
           .when(kind == "consultation", "cons").when(esc, "esc"))
    gp = F.col("source") == "gp"
    cell = ("person_id", "month", "start", "cls", "lab", "gp")
    cells = (events.select("person_id", "month", s.alias("start"), cls.alias("cls"),
                           lab.alias("lab"), gp.alias("gp"))
             .where(F.col("cls").isNotNull() | F.col("lab") | F.col("gp"))
             .repartition(n_tasks, *cell).groupBy(*cell)
             .agg(F.count(F.lit(1)).alias("n")))
    e, start, n, c = F.col("month"), F.col("start"), F.col("n"), F.col("cls")
    in6, in12 = start <= F.add_months(e, 6), start <= F.add_months(e, 12)

    def w(cond: Column) -> Column:
        return F.when(cond, n).otherwise(F.lit(0))

    adm, ae, fall, cons, es = (c == "adm"), (c == "ae"), (c == "fall"), (c == "cons"), (c == "esc")
    m_e = _month_no(e)
    counted = c.isNotNull()
    rows = F.array(
        F.when(counted | F.col("gp"), _delta_row(
            start, adm6=w(adm & in6), adm12=w(adm & in12), ae6=w(ae & in6), ae12=w(ae & in12),
            fall6=w(fall & in6), fall12=w(fall & in12), cons12=w(cons & in12),
            cons12_m=w(cons & in12) * m_e, esc6=w(es & in6), gp_any=w(F.col("gp")))),
        F.when(counted & in6, _delta_row(F.add_months(e, 7), adm6=-w(adm), ae6=-w(ae), fall6=-w(fall), esc6=-w(es))),
        F.when(counted & in12, _delta_row(F.add_months(e, 13), adm12=-w(adm), ae12=-w(ae), fall12=-w(fall),
                                          cons12=-w(cons), cons12_m=-w(cons) * m_e)),
        F.when(F.col("lab"), _delta_row(F.add_months(e, -(LABEL_HORIZON_MONTHS - 1)), label=n)),
        F.when(F.col("lab"), _delta_row(F.add_months(e, 1), label=-n)),
    )
    return cells.select("person_id", F.explode(rows).alias("d")).where(F.col("d").isNotNull()).select("person_id", "d.*")


def _months_to_last(dates: Sequence[dt.date]) -> list[dt.date]:
    return month_starts(dates[0], dates[-1])


def _by_month(month: Column, first: dt.date, values: Sequence) -> Column:
    """The entry of ``values`` for ``month``, one per month from ``first`` on; earlier months take the first, later ones null.

    One lookup costs the same at any number of dates. A comparison with each date would also make
    the generated code too long for the JVM to compile.
    """
    n = _month_no(month).cast("int") - F.lit(first.year * 12 + first.month - 1)
    return F.get(F.array(*[F.lit(v) for v in values]), F.when(n < 0, F.lit(0)).otherwise(n))


# Prediction dates whose flags fit into one long.
_FLAGS = 63


def _code_deltas(events: DataFrame, weights: DataFrame, dates: Sequence[dt.date], n_tasks: int) -> DataFrame:
    """Distinct-code features as deltas.

    Conditions: a code counts from the first month any of its events is visible.
    Medications: every event flags the prediction dates that see it in their last 12 months,
    one bit per date. The flags of a (person, code) are merged by a bitwise or, and each date
    at which the merged flag changes gives +1 or -1.
    """
    s = F.greatest(F.col("avail"), F.add_months(F.col("month"), 1))
    w = weights  # a per-code lookup: the planner broadcasts it only under its size threshold
    cond = (events.where((F.col("kind") == "condition") & F.col("code").isNotNull())
            .groupBy("person_id", "code").agg(F.min(s).alias("first"))
            .join(w, "code", "left"))
    cond_rows = cond.select("person_id", _delta_row(
        F.col("first"), n_cond=F.lit(1), n_ltc=F.when(F.col("is_ltc"), 1).otherwise(0),
        n_def=F.when(F.col("is_deficit"), 1).otherwise(0)).alias("d"))

    stop = F.add_months(F.col("month"), 13)
    months = _months_to_last(dates)
    flags = {}
    for i in range(0, len(dates), _FLAGS):
        from_month = [sum(1 << k for k, d in enumerate(dates[i:i + _FLAGS]) if d >= m) for m in months]
        seen, gone = (F.coalesce(_by_month(c, dates[0], from_month), F.lit(0)).cast("long") for c in (s, stop))
        flags[f"flags{i // _FLAGS}"] = seen.bitwiseAND(F.bitwise_not(gone))
    med = (events.where((F.col("kind") == "medication") & F.col("code").isNotNull())
           .select("person_id", "code", *[v.alias(k) for k, v in flags.items()])
           .where(F.greatest(F.lit(0), *flags) > 0)
           .groupBy("person_id", "code").agg(*[F.bit_or(k).alias(k) for k in flags])
           # Merged flags are few bytes, which would put them into one task, yet each is compared at every date.
           .repartition(n_tasks, "person_id", "code")
           .join(w, "code", "left"))
    counts = [F.shiftright(f"flags{i // _FLAGS}", i % _FLAGS).bitwiseAND(F.lit(1)) for i in range(len(dates))]
    changes = F.array(*[F.struct(F.lit(d).alias("date"), (now - before).alias("by"))
                        for d, now, before in zip(dates, counts, [F.lit(0), *counts], strict=False)])
    by = F.col("change.by")
    med_rows = (med.select("person_id", F.coalesce("acb_weight", F.lit(0.0)).alias("wt"), F.explode(changes).alias("change"))
                .where(by != 0)
                .select("person_id", _delta_row(F.col("change.date"), med12=by, acb12=by * F.col("wt")).alias("d")))
    return cond_rows.unionByName(med_rows).select("person_id", "d.*")


def _care_rows(events: DataFrame) -> DataFrame:
    """Latest care hours: the latest care_hours event per person and month it becomes visible."""
    s = F.greatest(F.col("avail"), F.add_months(F.col("month"), 1))
    key = care_order_key(F.col("event_ts"), F.col("event_id"))
    latest = (events.where(F.col("kind") == "care_hours")
              .groupBy("person_id", s.alias("start"))
              .agg(F.max(key).alias("k"), F.max_by("value", key).alias("v")))
    d = _delta_row(F.col("start"), care_key=F.col("k"), care_value=F.col("v"))
    return latest.select("person_id", d.alias("d")).select("person_id", "d.*")


def _date_from(month: Column, dates: Sequence[dt.date]) -> Column:
    """The first of the sorted ``dates`` from ``month`` on; null after the last."""
    return _by_month(month, dates[0], [next(d for d in dates if d >= m) for m in _months_to_last(dates)])


def feature_panel(person: DataFrame, history: DataFrame, address: DataFrame, areas: DataFrame,
                  value_sets: DataFrame, as_of_dates: Sequence[dt.date], min_age: int = COHORT_AGE,
                  data_end: dt.date = DATA_END, label_recorded_before: dt.date | None = None) -> DataFrame:
    """One row per cohort person per prediction date with every feature and the label.

    ``label_recorded_before`` restricts the outcome events to those recorded before
    a date, so a model trained on the labels uses only data known by then.
    Prediction dates must be the first of a month, since windows are kept in whole months.
    """
    as_of_dates = sorted(set(as_of_dates))
    if any(d.day != 1 for d in as_of_dates):
        raise ValueError("prediction dates must be the first day of a month")
    last_needed = as_of_dates[-1] + dt.timedelta(days=31 * LABEL_HORIZON_MONTHS + 31)
    hist = history.where(F.col("event_ts") < ntz(last_needed))
    # Four branches read the cleaned events; materialise them once in the shared
    # checkpoint folder instead of scanning and de-duplicating the history four times.
    n_tasks = tasks_for(hist)
    events = cut_lineage(clean_events(hist, n_tasks))
    weights = code_weights(value_sets)
    deltas = (_event_deltas(events, n_tasks, label_recorded_before)
              .unionByName(_code_deltas(events, weights, as_of_dates, n_tasks)).unionByName(_care_rows(events))
              .withColumn("month", _date_from(F.col("month"), as_of_dates)).where(F.col("month").isNotNull())
              .withColumn("age", F.lit(None).cast("int")))
    panel = cohort(person, as_of_dates, min_age)
    panel_rows = panel.select("person_id", F.col("as_of").alias("month"), *[
        F.lit(0).cast("double" if n == "acb12" else "long").alias(n) for n in _DELTAS],
        F.lit(None).cast(_CARE_KEY).alias("care_key"), F.lit(None).cast("double").alias("care_value"), "age")
    # One person's rows are few by now, so they meet in one task, for the sums as for the running totals.
    monthly = (deltas.unionByName(panel_rows).repartition(n_tasks, "person_id")
               .groupBy("person_id", "month")
               .agg(*[F.sum(n).alias(n) for n in _DELTAS], F.max("care_key").alias("care_key"),
                    F.max_by("care_value", "care_key").alias("care_value"), F.max("age").alias("age")))
    upto = Window.partitionBy("person_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = monthly.select("person_id", "month", "age", *[F.sum(n).over(upto).alias(n) for n in _DELTAS],
                             F.max_by("care_value", "care_key").over(upto).alias("care_value"))
    at = running.where(F.col("age").isNotNull())
    n_def_set = n_frailty_deficits(value_sets)
    m = _month_no(F.col("month"))
    label_ok = F.add_months(F.col("month"), LABEL_HORIZON_MONTHS) <= F.lit(data_end)
    out = at.select(
        "person_id", F.col("month").alias("as_of"), "age",
        F.col("n_cond").alias("n_conditions"), F.col("n_ltc"), F.col("med12").alias("n_medications_12m"),
        F.col("acb12").alias("acb_score"),
        F.col("adm6").alias("admissions_6m"), F.col("adm12").alias("admissions_12m"),
        F.col("ae6").alias("ae_visits_6m"), F.col("ae12").alias("ae_visits_12m"),
        F.col("fall6").alias("falls_6m"), F.col("fall12").alias("falls_12m"),
        F.col("care_value").alias("care_hours_latest"),
        F.col("n_def").alias("n_deficits"),
        F.when(n_def_set > 0, F.col("n_def") / n_def_set).otherwise(F.lit(0.0)).alias("frailty_index"),
        (F.col("cons12") / F.lit(12.0)).alias("consult_rate"),
        (((F.lit(6.5) - m) * F.col("cons12") + F.col("cons12_m")) / F.lit(143.0)).alias("consult_slope"),
        (F.col("esc6") > 0).alias("escalated"),
        (F.col("gp_any") == 0).alias("no_gp_record"),
        F.when(label_ok, F.when(F.col("label") > 0, 1).otherwise(0)).cast("int").alias("label"))
    areas_pp = person_areas(address, areas)
    return out.join(areas_pp, "person_id", "left")

"""Data checks of the risk inputs: note flags, missingness, outliers, class balance, correlation."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix.functions import text
from civix.risk.features import FEATURE_COLUMNS, age_at

NOTE_CONCEPTS = ("falls", "confusion", "not_coping", "carer_strain")


def risk_note_flags(case_notes: DataFrame, value_sets: DataFrame) -> DataFrame:
    """Per person with a note: whether any note mentions each concept's terms.

    Notes are lower-cased with every run of white space collapsed to one space;
    the lookup terms are normalised the same way. Each note is matched against
    the (small, broadcast) term list with ``contains``, then flags are OR-ed per person.
    """
    terms = (value_sets
             .where(F.col("set_name").isin(*[f"note_{c}" for c in NOTE_CONCEPTS]) & F.col("term").isNotNull())
             .select(F.regexp_replace(F.col("set_name"), "^note_", "").alias("concept"),
                     F.lower(F.regexp_replace("term", r"[ \t\r\n]+", " ")).alias("term")))
    # The term lists are a fixed lookup (a few phrases per concept), collected to build one expression.
    concept_terms = terms.groupBy("concept").agg(F.collect_set("term").alias("terms")).collect()
    by_concept = {r["concept"]: r["terms"] for r in concept_terms}
    notes = case_notes.where(F.col("case_notes").isNotNull()).select(
        "person_id", F.lower(F.regexp_replace("case_notes", r"[ \t\r\n]+", " ")).alias("note"))
    flags = []
    for c in NOTE_CONCEPTS:
        hit = F.lit(False)
        for t in sorted(by_concept.get(c, [])):
            hit = hit | F.col("note").contains(t)
        flags.append(F.bool_or(hit).alias(c))
    return notes.groupBy("person_id").agg(*flags)


def risk_missingness(panel: DataFrame) -> DataFrame:
    """Per deprivation decile (NULL its own group) and flag: n, n_missing and their rate."""
    flags = {"no_gp_record": F.col("no_gp_record"),
             "no_care_hours": F.col("care_hours_latest").isNull(),
             "no_address": F.col("deprivation_decile").isNull()}
    rows = panel.select("deprivation_decile", F.explode(F.array(*[
        F.struct(F.lit(k).alias("flag"), v.alias("missing")) for k, v in flags.items()])).alias("f"))
    return (rows.groupBy("deprivation_decile", F.col("f.flag").alias("flag"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("f.missing"), 1)).alias("n_missing"))
            .withColumn("rate", F.col("n_missing") / F.col("n")))


OUTLIER_AGE_DATE = dt.date(2024, 7, 1)


def risk_outliers(person: DataFrame, history: DataFrame, address: DataFrame,
                  age_date: dt.date = OUTLIER_AGE_DATE) -> DataFrame:
    """Implausible ages, negative stays, impossible care hours and likely duplicate people.

    Duplicates are found by grouping on the identity key and counting distinct
    people per key, never by pairing people.
    """
    age = age_at(F.col("dob"), F.lit(age_date))
    ages = (person.where(F.col("dob").isNotNull() & ((age < 0) | (age > 110)))
            .select(F.lit("person").alias("table_name"), F.col("person_id").alias("key_value"),
                    F.lit("implausible_age").alias("issue")))
    kind = text.norm_kind("kind")
    hist = (history.select("event_id", kind.alias("kind"), "value")
            .select(F.lit("history").alias("table_name"), F.col("event_id").alias("key_value"),
                    F.when((F.col("kind") == "admission") & (F.col("value") < 0), "negative_stay")
                    .when((F.col("kind") == "care_hours") & (F.col("value") > 168), "excess_care_hours").alias("issue"))
            .where(F.col("issue").isNotNull()).distinct())
    key = person.select(
        "person_id", F.upper(F.trim("first_name")).alias("fn"), F.upper(F.trim("surname")).alias("sn"),
        F.col("dob").cast("date").alias("d"))
    key = key.where(F.col("fn").isNotNull() & F.col("sn").isNotNull() & F.col("d").isNotNull())
    pcs = address.select("person_id", text.postcode_key("postcode").alias("pc")).where(F.col("pc").isNotNull())
    ident = key.join(pcs, "person_id").select("person_id", "fn", "sn", "d", "pc").distinct()
    shared = (ident.groupBy("fn", "sn", "d", "pc").agg(F.count_distinct("person_id").alias("n"))
              .where(F.col("n") > 1))
    dups = (ident.join(shared, ["fn", "sn", "d", "pc"], "left_semi").select("person_id").distinct()
            .select(F.lit("person").alias("table_name"), F.col("person_id").alias("key_value"),
                    F.lit("duplicate_person").alias("issue")))
    return ages.unionByName(hist).unionByName(dups)


AGE_BANDS = ((65, 69, "65-69"), (70, 74, "70-74"), (75, 79, "75-79"), (80, 84, "80-84"), (85, 89, "85-89"))


def age_band(age: F.Column) -> F.Column:
    """65-69 ... 85-89 and 90+."""
    out = None
    for lo, hi, name in AGE_BANDS:
        cond = (age >= lo) & (age <= hi)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out.when(age >= 90, "90+")


def group_values(panel: DataFrame) -> dict[str, F.Column]:
    """The grouping dimensions of the class-balance and fairness reports, as text."""
    return {
        "age_band": age_band(F.col("age")),
        "deprivation_decile": F.coalesce(F.col("deprivation_decile").cast("string"), F.lit("unknown")),
        "region": F.coalesce(F.col("region_code").cast("string"), F.lit("unknown")),
    }


def risk_segments(panel: DataFrame) -> DataFrame:
    """Class balance: n, positives and rate overall and per age band, decile and region.

    Each person row is exploded into one row per dimension and aggregated once.
    """
    dims = {"all": F.lit("all"), **group_values(panel)}
    rows = panel.select("label", F.explode(F.array(*[
        F.struct(F.lit(k).alias("dim"), v.alias("value")) for k, v in dims.items()])).alias("g"))
    return (rows.groupBy(F.col("g.dim").alias("dim"), F.col("g.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("label") == 1, 1)).alias("positives"))
            .withColumn("rate", F.col("positives") / F.col("n")))


def risk_correlation(features: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Pearson r and pair count for every unordered feature pair, in one aggregate pass."""
    pairs = list(itertools.combinations(sorted(columns), 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.count(F.when(both, 1)).alias(f"n{i}"), F.corr(x, y).alias(f"r{i}"),
                 F.var_pop(x).alias(f"vx{i}"), F.var_pop(y).alias(f"vy{i}")]
    wide = features.agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', n{i}, r{i}, vx{i}, vy{i}" for i, (a, b) in enumerate(pairs))
    long = wide.selectExpr(f"stack({len(pairs)}, {stack}) as (a, b, n, r, vx, vy)")
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return long.select("a", "b", F.col("n").cast("long"), F.when(ok, F.col("r")).cast("double").alias("r"))

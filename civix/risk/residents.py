"""Work that follows identity matching: a review queue for unmatched registrations and one record per resident."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civix.functions import text
from civix.risk.matching import identity_labels, risk_person_match

#: Identity fields that a registration and a person can agree on, and how many make them similar.
FIELDS = ("nino", "first_name", "surname", "dob", "postcode")
AGREEING = 3


def _name(column: str) -> Column:
    return F.nullif(F.upper(F.trim(column)), F.lit(""))


def _names() -> list[Column]:
    nino = F.when(text.nino_is_valid("nino"), text.normalised_nino("nino"))
    return [nino.alias("nino"), _name("first_name").alias("first_name"), _name("surname").alias("surname"), F.col("dob").cast("date").alias("dob")]


def match_review_queue(registrations: DataFrame, person: DataFrame, address: DataFrame) -> DataFrame:
    """Pairs (record_id, person_id) of an unmatched registration and a person who agree on at least three of five fields.

    Both sides are keyed by every combination of three known fields, so similar rows meet in an equality join and no
    others do. A pair that agrees on more than three fields meets under several combinations; the first one reports it.
    n_agree counts the fields, and one boolean names each. Null and empty values agree with nothing.
    """
    unmatched = risk_person_match(registrations, person, address).where("person_id is null").select("record_id")
    records = registrations.join(unmatched, "record_id", "left_semi").select("record_id", *_names(), F.nullif(text.postcode_key("postcode"), F.lit("")).alias("postcode"))
    homes = (address.select("person_id", F.nullif(text.postcode_key("postcode"), F.lit("")).alias("postcode"))
             .groupBy("person_id").agg(F.collect_set("postcode").alias("postcodes")))
    people = person.join(homes, "person_id", "left").select("person_id", *_names(), "postcodes", F.explode_outer("postcodes").alias("postcode"))
    triples = list(combinations(FIELDS, AGREEING))

    def keyed(rows: DataFrame) -> DataFrame:
        # Concatenation with a null is null, so a combination with an unknown field gives no key.
        keys = F.array(*[F.struct(F.lit(i).alias("triple"), F.concat(*[F.concat(F.col(f).cast("string"), F.lit("\x1f")) for f in fields]).alias("key"))
                         for i, fields in enumerate(triples)])
        return rows.select("*", F.explode(keys).alias("k")).select("*", "k.triple", "k.key").drop("k").where(F.col("key").isNotNull())

    # A person with several homes has the keys without a postcode once.
    theirs = keyed(people).dropDuplicates(["person_id", "triple", "key"]).select("triple", "key", "person_id", *[F.col(f).alias(f"their_{f}") for f in FIELDS[:-1]], "postcodes")
    same = {f: F.coalesce(F.col(f) == F.col(f"their_{f}"), F.lit(False)) for f in FIELDS[:-1]}
    same["postcode"] = F.coalesce(F.array_contains("postcodes", F.col("postcode")), F.lit(False))
    met = keyed(records).join(theirs, ["triple", "key"]).select("record_id", "person_id", "triple", *[s.alias(f"same_{f}") for f, s in same.items()])
    first = F.coalesce(*[F.when(F.col(f"same_{a}") & F.col(f"same_{b}") & F.col(f"same_{c}"), F.lit(i)) for i, (a, b, c) in enumerate(triples)])
    agree = sum((F.col(f"same_{f}").cast("int") for f in FIELDS), F.lit(0))
    return met.where(F.col("triple") == first).select("record_id", "person_id", agree.cast("int").alias("n_agree"), *[f"same_{f}" for f in FIELDS])


def resident_record(registrations: DataFrame, person: DataFrame, address: DataFrame) -> DataFrame:
    """One row per resident, merged from all their person rows and registrations.

    Each field takes its first known value: person rows come first, by person_id, then registrations from the latest one
    on, the larger record_id first on ties. One aggregation finds them all, with its partial results on every task, so a
    resident with many registrations is no heavier than others. ``dob_conflict`` tells that two dates of birth are known.
    """
    gender = text.std_gender("gender")
    people = person.select(
        F.lit(0).alias("t"), F.col("person_id").alias("id"), F.lit(0).cast("long").alias("age"), F.col("person_id").alias("tie"), *_names(), F.when(gender.isin("M", "F"), gender).alias("sex"),
        F.lit(None).cast("string").alias("ethnicity"), F.lit(None).cast("boolean").alias("lives_alone"))
    latest_first = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("registered_at"))
    records = registrations.select(
        F.lit(1).alias("t"), F.col("record_id").alias("id"), latest_first.alias("age"), (-F.col("record_id")).alias("tie"), *_names(), F.when(F.col("sex").isin("M", "F"), F.col("sex")).alias("sex"),
        F.when(F.col("ethnicity") != "Z", F.col("ethnicity")).alias("ethnicity"), "lives_alone")
    labels = identity_labels(registrations, person, address).select("node.t", "node.id", F.col("label.t").alias("named_by"), F.col("label.id").alias("cluster_id"))
    turn = F.struct("t", "age", "tie")
    fields = ("first_name", "surname", "nino", "dob", "sex", "ethnicity", "lives_alone")
    first_known = [F.min(F.when(F.col(f).isNotNull(), F.struct(turn.alias("turn"), f)))[f].alias(f) for f in fields]
    return (people.unionByName(records).join(labels, ["t", "id"]).groupBy("cluster_id", (F.col("named_by") == 0).alias("in_person"))
            .agg(F.count_if(F.col("t") == 0).alias("n_persons"), F.count_if(F.col("t") == 1).alias("n_records"), *first_known,
                 F.coalesce(F.min("dob") != F.max("dob"), F.lit(False)).alias("dob_conflict")))

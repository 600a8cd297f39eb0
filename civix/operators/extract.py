"""The person extract: joins, standardisation, the mandatory filter, rejects and totals.

Every join is on ``person_id``. Dependents are counted before they are joined, so
the one-to-many table never multiplies person rows, and a person's whole record
is built in one projection after the joins. Catalyst plans all four joins on one
key, so each input is shuffled at most once and AQE may broadcast small sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix import spec
from civix.functions import text
from civix.sources.tables import SourceTables, store_money


def dependent_counts(person: DataFrame, dependents: DataFrame) -> DataFrame:
    """One row per person row: its number of dependents rows, 0 when none.

    No age filter and no de-duplication; orphans are dropped by the join.
    The count is aggregated (partially, map side) before it meets person.
    """
    counts = dependents.groupBy("person_id").agg(F.count(F.lit(1)).alias("num_dependents"))
    return (person.select("person_id")
            .join(counts, "person_id", "left")
            .select("person_id", F.coalesce("num_dependents", F.lit(0)).cast("long").alias("num_dependents")))


def _upn(use_address_upn: bool):
    # The switch is resolved here, once per run, never per row.
    return (F.col("a.upn") if use_address_upn else F.col("p.person_id")).cast("string")


def person_wide(src: SourceTables, use_address_upn: bool = True) -> DataFrame:
    """Every person left-joined to address, arrears, case notes and the dependent count.

    A repeated child key repeats the person (the source does not enforce it). The
    result keeps raw columns under aliases p, a, r, n and the count ``num_dependents``.
    """
    counts = src.dependents.groupBy("person_id").agg(F.count(F.lit(1)).alias("num_dependents"))
    return (src.person.alias("p")
            .join(src.address.alias("a"), F.col("p.person_id") == F.col("a.person_id"), "left")
            .join(src.arrears.alias("r"), F.col("p.person_id") == F.col("r.person_id"), "left")
            .join(src.case_notes.alias("n"), F.col("p.person_id") == F.col("n.person_id"), "left")
            .join(counts.alias("d"), F.col("p.person_id") == F.col("d.person_id"), "left"))


def _standard_fields(use_address_upn: bool) -> list:
    return [
        _upn(use_address_upn).alias("upn"),
        text.std_name("p.first_name").alias("first_name"),
        text.std_middle_names("p.second_name", "p.third_name").alias("middle_names"),
        text.std_name("p.surname").alias("surname"),
        text.std_address("a.line_1", "a.line_2", "a.line_3", "a.line_4", "a.postcode").alias("address"),
        text.std_nino("p.nino").alias("nino"),
        text.std_dob("p.dob").alias("dob"),
        text.std_case_notes("n.case_notes").alias("case_notes"),
        text.std_money("r.debt").alias("arrears"),
        text.std_money("r.credit").alias("credit"),
        F.coalesce(F.col("d.num_dependents"), F.lit(0)).cast("long").alias("num_dependents"),
        text.std_gender("p.gender").alias("gender"),
    ]


def _mandatory(use_address_upn: bool):
    """Raw date of birth and the chosen UPN are both present."""
    return F.col("p.dob").isNotNull() & _upn(use_address_upn).isNotNull()


def person_standardised(src: SourceTables, use_address_upn: bool = True) -> DataFrame:
    """person_id plus the twelve standardised fields for every joined person row, unfiltered."""
    return person_wide(src, use_address_upn).select(
        F.col("p.person_id").alias("person_id"), *_standard_fields(use_address_upn))


def person_extract_with_id(src: SourceTables, use_address_upn: bool = True) -> DataFrame:
    """Accepted extract rows with their person_id kept (unsorted), for incremental jobs."""
    return (person_wide(src, use_address_upn)
            .where(_mandatory(use_address_upn))
            .select(F.col("p.person_id").alias("person_id"), *_standard_fields(use_address_upn)))


def person_extract(src: SourceTables, use_address_upn: bool = True, sort: bool = True) -> DataFrame:
    """The 12-field extract: accepted people only, sorted by UPN as text.

    The mandatory filter is on raw columns, so with the address switch Catalyst
    turns the address join inner and pushes ``dob IS NOT NULL`` to the scan.
    """
    out = (person_wide(src, use_address_upn)
           .where(_mandatory(use_address_upn))
           .select(*_standard_fields(use_address_upn)))
    return out.orderBy("upn") if sort else out


def reject_rows(person: DataFrame, address: DataFrame, use_address_upn: bool = True) -> DataFrame:
    """People failing a mandatory rule, with names as stored and every reason, in rule order."""
    joined = person.alias("p").join(address.alias("a"), F.col("p.person_id") == F.col("a.person_id"), "left")
    dob_missing = F.col("p.dob").isNull()
    if use_address_upn:
        upn_missing = F.col("a.upn").isNull()
        failed = dob_missing | upn_missing
        reasons = F.concat_ws("; ", F.when(dob_missing, F.lit(spec.REJECT_DOB)),
                              F.when(upn_missing, F.lit(spec.REJECT_UPN)))
    else:
        failed = dob_missing
        reasons = F.lit(spec.REJECT_DOB)
    return joined.where(failed).select(
        F.col("p.person_id").alias("person_id"), F.col("p.first_name").alias("first_name"),
        F.col("p.surname").alias("surname"), reasons.alias("reject_reason"))


def control_totals(person: DataFrame, arrears: DataFrame, dependents: DataFrame) -> DataFrame:
    """One row of reconciliation totals, in one pass over the three tables.

    The tables are projected to one shape and unioned, so a single aggregate
    (partial per task, then final) replaces a join of three one-row results.
    Money is summed after the store's whole-pound rounding; UPN is not looked at.
    """
    zero = F.lit(0)
    null_money = F.lit(None).cast(spec.STORE_MONEY_TYPE)
    rows = (person.select(F.lit(1).alias("is_person"), F.when(F.col("dob").isNotNull(), 1).otherwise(0).alias("has_dob"),
                          null_money.alias("debt"), null_money.alias("credit"), zero.alias("is_dep"))
            .unionByName(arrears.select(zero.alias("is_person"), zero.alias("has_dob"),
                                        store_money("debt").alias("debt"), store_money("credit").alias("credit"),
                                        zero.alias("is_dep")))
            .unionByName(dependents.select(zero.alias("is_person"), zero.alias("has_dob"),
                                           null_money.alias("debt"), null_money.alias("credit"),
                                           F.lit(1).alias("is_dep"))))
    agg = rows.agg(
        F.coalesce(F.sum("is_person"), zero).cast("long").alias("persons_in_source"),
        F.coalesce(F.sum("has_dob"), zero).cast("long").alias("persons_expected_in_extract"),
        F.coalesce(F.sum(F.col("is_person") - F.col("has_dob")), zero).cast("long").alias("persons_rejected"),
        F.sum("debt").cast(spec.EXTRACT_MONEY_TYPE).alias("total_arrears_source"),
        F.sum("credit").cast(spec.EXTRACT_MONEY_TYPE).alias("total_credit_source"),
        F.coalesce(F.sum("is_dep"), zero).cast("long").alias("total_dependents_source"),
    )
    return agg


def source_row_counts(src: SourceTables) -> DataFrame:
    """Row count of each of the five source tables, 0 for an empty one; one aggregate pass."""
    parts = [df.select(F.lit(name).alias("table_name")) for name, df in src.as_dict().items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = {name: F.count(F.when(F.col("table_name") == name, 1)).alias(name) for name in spec.SOURCE_TABLES}
    wide = rows.agg(*counts.values())
    stack = ", ".join(f"'{n}', `{n}`" for n in spec.SOURCE_TABLES)
    return wide.selectExpr(f"stack({len(spec.SOURCE_TABLES)}, {stack}) as (table_name, n)")

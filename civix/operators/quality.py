"""Profiling and data-quality reports over the raw source tables.

They only describe: nothing here changes or drops a row of the extract. Each is a
filter or a key-only join, so Catalyst pushes the predicates to the scan and
prunes every column a report does not show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civix import spec
from civix.functions import text
from civix.sources.tables import SourceTables, store_money


def dq_null_dob(person: DataFrame) -> DataFrame:
    """NULL_DOB: people whose date of birth is missing."""
    return person.where(F.col("dob").isNull()).select(
        F.lit("NULL_DOB").alias("issue"), "person_id", "first_name", "surname", "dob")


def dq_unmapped_gender(person: DataFrame) -> DataFrame:
    """UNMAPPED_GENDER: non-NULL gender that, space-trimmed and lower-cased, is no known value."""
    g = F.lower(F.trim("gender"))
    return person.where(F.col("gender").isNotNull() & ~g.isin(*spec.GENDER_KNOWN_VALUES)).select(
        F.lit("UNMAPPED_GENDER").alias("issue"), "person_id", "gender")


def dq_suspect_nino(person: DataFrame) -> DataFrame:
    """SUSPECT_NINO: non-NULL NINO that is the UNKNOWN sentinel or misses the pattern."""
    n = text.normalised_nino("nino")
    suspect = (n == F.lit(spec.NINO_UNKNOWN)) | ~n.rlike(spec.NINO_PATTERN)
    return person.where(F.col("nino").isNotNull() & suspect).select(
        F.lit("SUSPECT_NINO").alias("issue"), "person_id", "nino")


def dq_money_scale(arrears: DataFrame) -> DataFrame:
    """MONEY_SCALE_RISK: every arrears row with the whole-pound money the store keeps."""
    return arrears.select(F.lit("MONEY_SCALE_RISK").alias("issue"), "person_id",
                          *[store_money(c).alias(c) for c in spec.MONEY_COLUMNS])


def dq_address_quality(address: DataFrame) -> DataFrame:
    """ADDRESS_QUALITY: line 1 missing or a sentinel (upper-cased, not trimmed), or postcode missing."""
    bad = (F.col("line_1").isNull()
           | F.upper("line_1").startswith(spec.NO_ADDRESS_SENTINEL)
           | F.col("postcode").isNull())
    return address.where(bad).select(F.lit("ADDRESS_QUALITY").alias("issue"), "person_id", "line_1", "postcode")


def dq_null_upn(person: DataFrame, address: DataFrame) -> DataFrame:
    """NULL_UPN: people with no address row or an address row whose UPN is NULL.

    The UPN switch is ignored; a person with two NULL-UPN address rows appears twice.
    """
    return (person.alias("p")
            .join(address.select("person_id", "upn").alias("a"), F.col("p.person_id") == F.col("a.person_id"), "left")
            .where(F.col("a.upn").isNull())
            .select(F.lit("NULL_UPN").alias("issue"), F.col("p.person_id").alias("person_id"),
                    F.col("p.first_name").alias("first_name"), F.col("p.surname").alias("surname")))


def dq_coverage(person: DataFrame, address: DataFrame, arrears: DataFrame, case_notes: DataFrame) -> DataFrame:
    """For every person, which of address, arrears and case notes has no row for them.

    Child tables are reduced to distinct keys before the join, so repeated child
    rows never repeat the person.
    """
    def present(df: DataFrame, flag: str) -> DataFrame:
        return df.select("person_id").distinct().withColumn(flag, F.lit(True))

    out = (person.select("person_id")
           .join(present(address, "_a"), "person_id", "left")
           .join(present(arrears, "_r"), "person_id", "left")
           .join(present(case_notes, "_n"), "person_id", "left"))
    return out.select(
        "person_id",
        F.when(F.col("_a").isNull(), "no_address").otherwise("").alias("addr"),
        F.when(F.col("_r").isNull(), "no_arrears").otherwise("").alias("arrears"),
        F.when(F.col("_n").isNull(), "no_casenotes").otherwise("").alias("casenotes"))


def dq_id_overlap(person: DataFrame, address: DataFrame) -> DataFrame:
    """Address rows whose UPN equals the person_id of some other person."""
    ids = person.select(F.col("person_id").alias("other_id")).distinct()
    return (address.where(F.col("upn").isNotNull() & (F.col("upn") != F.col("person_id")))
            .join(ids, F.col("upn") == F.col("other_id"), "left_semi")
            .select("person_id", "upn"))


def dq_duplicate_upn(extract: DataFrame) -> DataFrame:
    """UPN texts that occur on two or more extract rows, with their row count."""
    return (extract.groupBy("upn").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# Ten or more digits in a row; one space between two digits does not break the run.
PHONE_PATTERN = r"[0-9](?: ?[0-9]){9,}"
NOTE_MAX_LENGTH = 7000


def dq_note_hazards(case_notes: DataFrame) -> DataFrame:
    """Per non-NULL note: line breaks, tabs, delimiter, quotes, e-mail, phone number, over-length."""
    c = F.col("case_notes")
    return case_notes.where(c.isNotNull()).select(
        "person_id",
        (c.contains("\r") | c.contains("\n")).alias("has_newline"),
        c.contains("\t").alias("has_tab"),
        c.contains("|").alias("has_delimiter"),
        c.contains('"').alias("has_quote"),
        c.rlike(EMAIL_PATTERN).alias("has_email"),
        c.rlike(PHONE_PATTERN).alias("has_phone"),
        (F.length(c) > NOTE_MAX_LENGTH).alias("over_length"))


def case_notes_redacted(case_notes: DataFrame) -> DataFrame:
    """Per note row: the note with e-mail addresses as ``[email]`` and phone numbers as ``[phone]``, and their number.

    Addresses go first, so digits inside one are not taken for a phone number. ``dq_note_hazards`` finds neither in the
    result, and redacting it again changes nothing. A null note stays null.
    """
    # Both match what the patterns above do. An address starts where its run of characters does, or right after the one
    # before, and nothing is given back, so that long runs of digits or letters take no longer than others.
    email = F.lit(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
    phone = F.lit(f"{PHONE_PATTERN}+")
    without_email = F.regexp_replace("case_notes", email, F.lit("[email]"))
    n_masked = F.regexp_count("case_notes", email) + F.regexp_count(without_email, phone)
    return case_notes.select("person_id", F.regexp_replace(without_email, phone, F.lit("[phone]")).alias("case_notes"),
                             F.coalesce(n_masked, F.lit(0)).cast("long").alias("n_masked"))


# One or two letters, a digit, an optional letter or digit, then the inward digit and two letters.
POSTCODE_UNSPACED = r"^[A-Z]{1,2}[0-9][A-Z0-9]?[0-9][A-Z]{2}\z"
POSTCODE_SPACED = r"^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}\z"


def dq_postcode_format(address: DataFrame) -> DataFrame:
    """MISSING, UNSPACED or BAD_FORMAT postcodes; well-formed ones are not listed."""
    p = F.upper(F.trim("postcode"))
    issue = (F.when(F.col("postcode").isNull() | (p == ""), "MISSING")
             .when(p.rlike(POSTCODE_UNSPACED), "UNSPACED")
             .when(~p.rlike(POSTCODE_SPACED), "BAD_FORMAT"))
    return (address.select("person_id", "postcode", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def dq_precision_loss(arrears: DataFrame) -> DataFrame:
    """Per money column, how many sent values rounding changes and the net and absolute change."""
    aggs = []
    for c in spec.MONEY_COLUMNS:
        diff = store_money(c).cast(spec.SENT_MONEY_TYPE) - F.col(c)
        aggs += [F.count(c).alias(f"{c}_n"),
                 F.count(F.when(diff != 0, 1)).alias(f"{c}_changed"),
                 F.coalesce(F.sum(diff), F.lit(0)).cast("decimal(18,2)").alias(f"{c}_net"),
                 F.coalesce(F.sum(F.abs(diff)), F.lit(0)).cast("decimal(18,2)").alias(f"{c}_abs")]
    wide = arrears.agg(*aggs)
    stack = ", ".join(f"'{c}', {c}_n, {c}_changed, {c}_net, {c}_abs" for c in spec.MONEY_COLUMNS)
    return wide.selectExpr(
        f"stack({len(spec.MONEY_COLUMNS)}, {stack}) as (column_name, n_values, n_changed, net_change, abs_change)")


# Text columns checked for characters outside ASCII, per source table.
TEXT_COLUMNS = {
    "person": ("first_name", "second_name", "third_name", "surname", "nino", "gender"),
    "address": ("line_1", "line_2", "line_3", "line_4", "postcode"),
    "case_notes": ("case_notes",),
    "dependents": ("name",),
}


def _counts_long(df: DataFrame, table: str, measures: dict[tuple[str, str], object]) -> DataFrame:
    """One aggregate pass over ``df``, returned as (table_name, column_name, issue, n) rows."""
    names = [f"m{i}" for i in range(len(measures))]
    wide = df.agg(*[m.alias(n) for m, n in zip(measures.values(), names)])
    stack = ", ".join(f"'{col}', '{issue}', {n}" for (col, issue), n in zip(measures, names))
    return wide.selectExpr(f"'{table}' as table_name",
                           f"stack({len(names)}, {stack}) as (column_name, issue, n)")


def dq_type_hazards(src: SourceTables) -> DataFrame:
    """Dates of birth with a time of day and text values outside ASCII, counted where present."""
    non_ascii = r"[^\x00-\x7F]"
    parts = []
    for table, cols in TEXT_COLUMNS.items():
        df = getattr(src, table)
        measures = {(c, "NON_ASCII"): F.count(F.when(F.col(c).rlike(non_ascii), 1)) for c in cols}
        if table == "person":
            has_time = F.col("dob") != F.col("dob").cast("date").cast(T.TimestampNTZType())
            measures[("dob", "DOB_HAS_TIME")] = F.count(F.when(has_time, 1))
        parts.append(_counts_long(df, table, measures))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0)


def profile_counts(reports: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named report; one small aggregate per report, unioned."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(issue).alias("issue"), "n")
             for issue, df in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_reports(src: SourceTables) -> dict[str, DataFrame]:
    """The seven source profiling reports, keyed by their issue name."""
    coverage = dq_coverage(src.person, src.address, src.arrears, src.case_notes)
    return {
        "NULL_DOB": dq_null_dob(src.person),
        "UNMAPPED_GENDER": dq_unmapped_gender(src.person),
        "SUSPECT_NINO": dq_suspect_nino(src.person),
        "MONEY_SCALE_RISK": dq_money_scale(src.arrears),
        "ADDRESS_QUALITY": dq_address_quality(src.address),
        "NULL_UPN": dq_null_upn(src.person, src.address),
        "COVERAGE": coverage,
    }


def profile_sources(src: SourceTables) -> DataFrame:
    """Row count of each profiling report; COVERAGE counts people with any gap."""
    reports = profile_reports(src)
    cov = reports["COVERAGE"]
    reports["COVERAGE"] = cov.where((F.col("addr") != "") | (F.col("arrears") != "") | (F.col("casenotes") != ""))
    return profile_counts(reports)


HLL_LG_K = 14


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls, approximate distinct values and longest text of every column, in one pass.

    Distinct values use mergeable HLL sketches (exact while a column has few values);
    the empty string counts as a value.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        # Sketches skip empty strings; a fixed one-character prefix keeps '' a countable value.
        key = c if isinstance(f.dataType, (T.LongType, T.IntegerType)) else F.concat(F.lit("v"), c.cast("string"))
        aggs += [F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__null"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(key, HLL_LG_K)).alias(f"{f.name}__distinct"),
                 (F.max(F.length(c)) if isinstance(f.dataType, T.StringType)
                  else F.lit(None).cast("int")).alias(f"{f.name}__len")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', `{f.name}__null`, `{f.name}__distinct`, `{f.name}__len`" for f in df.schema.fields)
    return wide.selectExpr(
        f"'{table}' as table_name",
        f"stack({len(df.schema.fields)}, {stack}) as (column_name, n_null, approx_distinct, max_length)",
        "__rows as n_rows",
    ).select("table_name", "column_name", "n_rows", F.col("n_null").cast("long"),
             F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("long").alias("approx_distinct"),
             F.col("max_length").cast("int"))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, unioned."""
    parts = [profile_table(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Declared schemas, fixed values of the delivery format and run settings.

Everything the extract must reproduce byte for byte (header text, sentinel,
gender codes, NINO pattern) lives here as plain data so the jobs stay short.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# --- source schemas: declared, never inferred -------------------------------------------------

PERSON_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("second_name", T.StringType()),
    T.StructField("third_name", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("nino", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("dob", T.TimestampNTZType()),
])

ADDRESS_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("line_1", T.StringType()),
    T.StructField("line_2", T.StringType()),
    T.StructField("line_3", T.StringType()),
    T.StructField("line_4", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("upn", T.LongType()),
])

# Money arrives with pence; the store keeps whole pounds (see STORE_MONEY_TYPE).
SENT_MONEY_TYPE = T.DecimalType(18, 2)
STORE_MONEY_TYPE = T.DecimalType(18, 0)
EXTRACT_MONEY_TYPE = T.DecimalType(18, 2)
MONEY_COLUMNS = ("debt", "credit", "pending")

ARREARS_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("debt", SENT_MONEY_TYPE),
    T.StructField("credit", SENT_MONEY_TYPE),
    T.StructField("pending", SENT_MONEY_TYPE),
])

CASE_NOTES_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("case_notes", T.StringType()),
])

DEPENDENTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

CHANGES_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("op", T.StringType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

REGISTRATIONS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("nino", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("dob", T.TimestampNTZType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("ethnicity", T.StringType()),
    T.StructField("lives_alone", T.BooleanType()),
    T.StructField("registered_at", T.TimestampNTZType()),
])

AREAS_SCHEMA = T.StructType([
    T.StructField("district", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("deprivation_decile", T.IntegerType()),
    T.StructField("region_code", T.IntegerType()),
])

VALUE_SETS_SCHEMA = T.StructType([
    T.StructField("set_name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SOURCE_TABLES = ("person", "address", "arrears", "case_notes", "dependents")

SCHEMAS = {
    "person": PERSON_SCHEMA,
    "address": ADDRESS_SCHEMA,
    "arrears": ARREARS_SCHEMA,
    "case_notes": CASE_NOTES_SCHEMA,
    "dependents": DEPENDENTS_SCHEMA,
    "changes": CHANGES_SCHEMA,
    "history": HISTORY_SCHEMA,
    "registrations": REGISTRATIONS_SCHEMA,
    "areas": AREAS_SCHEMA,
    "value_sets": VALUE_SETS_SCHEMA,
}

# Primary key of each source table; one-to-one children are keyed on person_id.
PRIMARY_KEYS = {
    "person": "person_id",
    "address": "person_id",
    "arrears": "person_id",
    "case_notes": "person_id",
    "dependents": "id",
}

# Column length limits of the source database, in characters.
MAX_LENGTHS = {
    "person": {"first_name": 50, "second_name": 50, "third_name": 50, "surname": 50,
               "nino": 15, "gender": 9},
    "address": {"line_1": 50, "line_2": 50, "line_3": 50, "line_4": 50, "postcode": 9},
    "case_notes": {"case_notes": 7000},
    "dependents": {"name": 50},
}

# --- the delivered record ---------------------------------------------------------------------

# Output columns of the extract, in file order, with the header text of each.
EXTRACT_FIELDS = (
    ("upn", "UPN"),
    ("first_name", "First Name"),
    ("middle_names", "Middle Names"),
    ("surname", "Surname"),
    ("address", "Address"),
    ("nino", "NINO"),
    ("dob", "DOB"),
    ("case_notes", "Case Notes"),
    ("arrears", "Arrears"),
    ("credit", "Credit"),
    ("num_dependents", "Number of Dependents"),
    ("gender", "Gender"),
)
EXTRACT_COLUMNS = tuple(name for name, _ in EXTRACT_FIELDS)
FILE_DELIMITER = "|"
FILE_HEADER = FILE_DELIMITER.join(text for _, text in EXTRACT_FIELDS)
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Gender free text (trimmed, lower-cased) and the code it maps to; anything else is X.
GENDER_CODES = {"m": "M", "male": "M", "f": "F", "female": "F", "o": "O", "other": "O"}
# Values the profiling report accepts without flagging them as unmapped.
GENDER_KNOWN_VALUES = ("m", "male", "f", "female", "o", "other", "x", "unknown")
GENDER_OUTPUT_CODES = ("M", "F", "O", "X")

# Line-1 prefix that marks "no address" (compared upper-cased).
NO_ADDRESS_SENTINEL = "NO ADDRESS"
# NINO sentinel meaning "not known".
NINO_UNKNOWN = "UNKNOWN"
# Two letters, six digits, one letter A-D; \z so a trailing newline fails.
NINO_PATTERN = r"^[A-Z]{2}[0-9]{6}[A-D]\z"

REJECT_DOB = "DOB missing (mandatory)"
REJECT_UPN = "UPN missing (mandatory)"


@dataclass(frozen=True)
class ExtractConfig:
    """Run settings of one extract.

    use_address_upn: take UPN from address.upn (True) or use person_id as UPN (False).
    The switch is resolved in Python, once per run; it is not a per-row fallback.
    """

    use_address_upn: bool = True
    prefix: str = "MyOrg"
    tag: str = "EXTRACTV3"
    period: dt.date = dt.date(2024, 6, 30)

    def file_name(self) -> str:
        return f"{self.prefix}_{self.period:%d%m%Y}_{self.tag}.csv"

"""The three-person sample the delivery format was specified with (synthetic people)."""

import datetime as dt
from decimal import Decimal

from civix import spec
from civix.sources.tables import SourceTables

NOTE_1234 = ("First meeting went well, Trevor has been having trouble getting to the shops, will refer him "
             "to the appropriate service. Mel Griffiths | Mob :0787978797 | Email: mel@gov.org")
NOTE_5678 = "Tried to Telephone, no answer. Wil try again in a few days"
NOTE_9012 = "First meeting has been booked in at:\nRoom 3\nTown Hall\nAnytown\n"

# Expected delivery file of the sample: SHA-256 and size in bytes.
GOLDEN_SHA256 = "90e9555c13031aab62e0cdea715a9aa9547311083eecd23ec681058d91b32f38"
GOLDEN_BYTES = 546


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def sample_tables(spark) -> SourceTables:
    person = spark.createDataFrame([
        (1234, "Trevor", "Ernest", None, "Bayliss", "MN8987Y", "Male", dt.datetime(1964, 8, 14)),
        (5678, "Stephen", "Jeremy", "Thomas", "Jones", "LK 89 65 D", None, dt.datetime(1972, 3, 7)),
        (9012, "Rachael", None, None, "Bolton", "UNKNOWN", "Female", None),
    ], spec.PERSON_SCHEMA)
    case_notes = spark.createDataFrame([(1234, NOTE_1234), (5678, NOTE_5678), (9012, NOTE_9012)],
                                       spec.CASE_NOTES_SCHEMA)
    arrears = spark.createDataFrame([
        (1234, None, money(34.99), None), (5678, money(0), money(0), money(0)),
        (9012, money(1090), money(0), money(650))], spec.ARREARS_SCHEMA)
    address = spark.createDataFrame([
        (1234, "54 Last lane", "Trompington", "Gravesham", "Kent", "GR39JL", 5678),
        (5678, "1 The View", "Saddlers Wells", None, None, None, 9182),
        (9012, "NO ADDRESS GIVEN", None, None, None, None, 8899)], spec.ADDRESS_SCHEMA)
    dependents = spark.createDataFrame([
        (1, 1234, "Holly Bayliss", 5), (2, 1234, "George Bayliss", 9), (3, 5678, "James Jones", 15)],
        spec.DEPENDENTS_SCHEMA)
    return SourceTables(person=person, address=address, arrears=arrears, case_notes=case_notes,
                        dependents=dependents)

"""Column builders that standardise the extract fields.

All of them are native Spark expressions, so a projection built from them stays
inside whole-stage code generation; none needs a join or a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civix import spec


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; the empty result becomes NULL; case is kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def std_name(c: Column | str) -> Column:
    """First name and surname: ``clean``."""
    return clean(c)


def std_middle_names(second: Column | str, third: Column | str) -> Column:
    """Cleaned second and third names joined by one space; NULL if neither is present."""
    return clean(F.concat_ws(" ", clean(second), clean(third)))


def is_no_address(line_1: Column | str) -> Column:
    """Line 1, trimmed and upper-cased, starts with the no-address sentinel."""
    return F.upper(F.trim(_col(line_1))).startswith(spec.NO_ADDRESS_SENTINEL)


def std_address(line_1, line_2, line_3, line_4, postcode) -> Column:
    """Lines 1-4 and postcode joined by ', '.

    Parts blank after trimming are skipped, as is a sentinel line 1; the kept parts
    keep their own padding and only the joined result is trimmed.
    """
    def part(c, extra_skip: Column | None = None) -> Column:
        c = _col(c)
        keep = F.trim(c) != F.lit("")
        if extra_skip is not None:
            keep = keep & ~extra_skip
        return F.when(keep, c)

    parts = [part(line_1, is_no_address(line_1))] + [part(c) for c in (line_2, line_3, line_4, postcode)]
    return clean(F.concat_ws(", ", *parts))


def normalised_nino(c: Column | str) -> Column:
    """NINO with every U+0020 removed and upper-cased."""
    return F.upper(F.replace(_col(c), F.lit(" "), F.lit("")))


def std_nino(c: Column | str) -> Column:
    """Normalised NINO; the UNKNOWN sentinel and the empty string become NULL.

    Values that fail the pattern pass through; the profiling report lists them.
    """
    n = normalised_nino(c)
    return F.nullif(F.nullif(n, F.lit(spec.NINO_UNKNOWN)), F.lit(""))


def nino_is_valid(c: Column | str) -> Column:
    """Normalised NINO fits two letters, six digits and A-D with nothing around it."""
    return normalised_nino(c).rlike(spec.NINO_PATTERN)


def std_dob(c: Column | str) -> Column:
    """Date of birth as dd/MM/yyyy; the time of day is dropped."""
    return F.date_format(_col(c), "dd/MM/yyyy")


def std_case_notes(c: Column | str) -> Column:
    """CR, LF and tab each become one space (so CRLF gives two), then ``clean``."""
    return clean(F.translate(_col(c), "\r\n\t", "   "))


def std_money(c: Column | str) -> Column:
    """Money as delivered: whole pounds (half away from zero) shown with two decimals."""
    return _col(c).cast(spec.STORE_MONEY_TYPE).cast(spec.EXTRACT_MONEY_TYPE)


def std_gender(c: Column | str) -> Column:
    """Cleaned, lower-cased gender mapped to M, F or O; anything else, NULL included, is X."""
    g = F.lower(clean(c))
    out = None
    for code in ("M", "F", "O"):
        values = [k for k, v in spec.GENDER_CODES.items() if v == code]
        out = (F.when(g.isin(*values), F.lit(code)) if out is None
               else out.when(g.isin(*values), F.lit(code)))
    return out.otherwise(F.lit("X"))


def postcode_key(c: Column | str) -> Column:
    """Postcode with every space removed and upper-cased, for matching."""
    return F.upper(F.replace(_col(c), F.lit(" "), F.lit("")))


def postcode_district(c: Column | str) -> Column:
    """Outward code of a postcode: the matching key without its last three characters."""
    k = postcode_key(c)
    return F.when(F.length(k) > 3, k.substr(F.lit(1), F.length(k) - F.lit(3)))


# White space as regular expressions define \s: space, tab, LF, vertical tab, form feed, CR.
WHITESPACE = " \t\n\x0b\f\r"


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, LF, VT, FF, CR)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def norm_kind(c: Column | str) -> Column:
    """Event kind trimmed of white space and lower-cased."""
    return F.lower(trim_whitespace(c))

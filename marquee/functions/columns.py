"""Column expressions shared by the catalog, member and feed jobs.

Every function maps Columns to a Column built only from Spark's built-in
functions, so it stays inside whole-stage code generation and is pushed
into scans where Catalyst can do so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, nothing else.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# The characters Python's str.strip() and str.split() treat as white space,
# as a Java regex class: ASCII white space, U+001C-U+001F, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

_BLANK_TEXT = f"^{WHITESPACE_CLASS}*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Text with leading and trailing space characters removed."""
    return F.trim(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Text with leading and trailing white space (tabs, line breaks too) removed."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or holds only white space; NULL for NULL."""
    return _col(c).rlike(_BLANK_TEXT)


def int_in_text(c: Column | str) -> Column:
    """The integer written in a text: trimmed of spaces, an optional sign and
    digits within int range; anything else is NULL.

    Unlike a plain cast this never raises under ANSI mode and rejects text
    with a decimal point or exponent ('2019.0', '1e3').
    """
    t = strip_spaces(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def reads_as_int(c: Column | str) -> Column:
    """True when int_in_text gives a value; False for NULL input."""
    return F.coalesce(int_in_text(c).isNotNull(), F.lit(False))


def running_minutes(duration: Column | str) -> Column:
    """Minutes of a running-time text under the catalog's length rule.

    A text of exactly 7 characters reads its first 4; a shorter text reads
    its first 3; a longer text and NULL give 0. The rule looks at length,
    not at the unit, so '1000 min' and '2 Seasons' both give 0, and a
    prefix that is not an integer ('9 m') gives NULL.
    """
    d = _col(duration)
    n = F.length(d)
    return (
        F.when(n == 7, int_in_text(F.substring(d, 1, 4)))
        .when(n < 7, int_in_text(F.substring(d, 1, 3)))
        .otherwise(F.lit(0))
    )


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half-up to two decimals, exactly.

    Integer arithmetic avoids the double rounding that floating point or
    decimal division at a fixed scale can introduce.
    """
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    hundredths = F.call_function("div", p * 20000 + w, w * 2)
    return hundredths.cast("double") / 100.0


def canonical_type(c: Column | str) -> Column:
    """'Movie' or 'TV Show' for any case and surrounding white space, else NULL."""
    t = F.lower(strip_whitespace(c))
    return F.when(t == "movie", F.lit("Movie")).when(t == "tv show", F.lit("TV Show"))


def run_date_text(run_date) -> Column:
    """The run date as a constant yyyyMMdd string."""
    return F.lit(run_date.strftime("%Y%m%d"))


def run_date_int(run_date) -> Column:
    """The run date as a constant yyyyMMdd integer."""
    return F.lit(int(run_date.strftime("%Y%m%d")))


def split_list(c: Column | str) -> Column:
    """Comma list to the array of its distinct non-empty trimmed pieces."""
    pieces = F.transform(F.split(_col(c), ","), lambda p: strip_whitespace(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def row_digest(*cols: Column | str) -> Column:
    """SHA-256 of the JSON form of the given columns: equal for rows with
    equal values (NULL equal to NULL), and a 32-byte stand-in for wide rows
    in groupings, so shuffles carry the digest instead of the text."""
    return F.sha2(F.to_json(F.struct(*[_col(c) for c in cols])), 256)


# A lower-case version-4 UUID: 8-4-4-4-12 hex digits, version digit 4 and
# variant digit 8, 9, a or b.
UUID_V4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"


def is_uuid_v4(c: Column | str) -> Column:
    return _col(c).rlike(UUID_V4_PATTERN)

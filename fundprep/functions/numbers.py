"""Locale-aware number text as native Spark expressions.

Every function maps a string ``Column`` to a ``Column`` and stays inside the
JVM: ``translate`` deletes grouping characters, one anchored regular
expression validates the rest, and ``try_cast`` converts. Nothing here runs
Python per row, and nothing depends on the session's ANSI setting.

Formats may be given as plain strings (constant-folded by Catalyst, the
fast path) or as Columns (for formats that vary per row, e.g. after a join
with a feed-format table).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrStr = Column | str

MAX_PRECISION = 38


def _lit(value: ColumnOrStr) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _col(value: ColumnOrStr) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def _quoted(mark: ColumnOrStr) -> Column:
    """The mark as a literal inside a Java regular expression."""
    if isinstance(mark, Column):
        return F.concat(F.lit(r"\Q"), mark, F.lit(r"\E"))
    return F.lit(r"\Q" + mark + r"\E")


def numeric_pattern(mark: ColumnOrStr = ".") -> Column:
    """Digits with at most one mark and at least one digit, anchored.

    ``\\z`` is used rather than ``$`` because ``$`` would accept a trailing
    newline.
    """
    q = _quoted(mark)
    return F.concat(
        F.lit(r"\A(?:[0-9]+(?:"), q, F.lit(r"[0-9]*)?|"), q, F.lit(r"[0-9]+)\z")
    )


def strip_chars(col: ColumnOrStr, chars: ColumnOrStr) -> Column:
    """Delete every character listed in ``chars``."""
    if isinstance(chars, Column):
        return F.call_function("translate", _col(col), chars, F.lit(""))
    if chars == "":
        return _col(col)
    return F.translate(_col(col), chars, "")


def with_point(col: ColumnOrStr, group_chars: str | Column = "", mark: ColumnOrStr = ".") -> Column:
    """The text without grouping characters and with ``.`` for its decimal mark, so
    that texts of all formats can be parsed alike. A point that isn't the mark becomes
    a NUL character, which no number has."""
    stripped = strip_chars(col, group_chars)
    marked = F.replace(F.replace(stripped, F.lit("."), F.lit("\0")), _lit(mark), F.lit("."))
    if isinstance(mark, Column):
        return F.when(mark == ".", stripped).otherwise(marked)
    return stripped if mark == "." else marked


def is_numeric_text(col: ColumnOrStr, group_chars: ColumnOrStr = "",
                    mark: ColumnOrStr = ".") -> Column:
    """True if the text, grouping characters deleted, is digits with at most
    one ``mark`` and at least one digit. NULL stays NULL."""
    stripped = strip_chars(col, group_chars)
    return F.regexp_like(stripped, numeric_pattern(mark))


def normalize_number(col: ColumnOrStr, group_chars: ColumnOrStr = "",
                     mark: ColumnOrStr = ".") -> Column:
    """Plain digits with ``.`` as the point, or NULL for invalid text.

    Leading and trailing zeros are kept, so the digit counts of the input
    survive.
    """
    stripped = strip_chars(col, group_chars)
    return F.when(
        F.regexp_like(stripped, numeric_pattern(mark)),
        F.replace(stripped, _lit(mark), F.lit(".")),
    )


SIGNED_PATTERN = r"\A-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
UNSIGNED_PATTERN = r"\A(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
DIGITS_PATTERN = r"\A[0-9]+\z"
WHOLE_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"


def normalize_signed(col: ColumnOrStr) -> Column:
    """Signed decimal text (optional leading ``-``) kept as is, else NULL."""
    c = _col(col)
    return F.when(c.rlike(SIGNED_PATTERN), c)


def unsigned_part(normalized: ColumnOrStr) -> Column:
    """The digits and point of a normalized value, without its sign."""
    return F.regexp_replace(_col(normalized), r"\A-", "")


def to_decimal(normalized: ColumnOrStr, precision: int, scale: int) -> Column:
    """Cast normalized text to ``decimal(precision, scale)``.

    The cast rounds half up; text that does not fit gives NULL.
    """
    check_shape(precision, scale)
    return _col(normalized).try_cast(DecimalType(precision, scale))


def parse_decimal(col: ColumnOrStr, precision: int, scale: int,
                  group_chars: ColumnOrStr = "'", mark: ColumnOrStr = ".") -> Column:
    """Locale-formatted text to a declared decimal type (unsigned)."""
    return to_decimal(normalize_number(col, group_chars, mark), precision, scale)


def parse_signed_decimal(col: ColumnOrStr, precision: int, scale: int) -> Column:
    """Signed plain decimal text to a declared decimal type."""
    return to_decimal(normalize_signed(col), precision, scale)


def parse_signed_double(col: ColumnOrStr) -> Column:
    """Signed plain decimal text as a double, NULL if it does not parse."""
    return normalize_signed(col).try_cast("double")


def parse_whole(col: ColumnOrStr, group_chars: ColumnOrStr = "",
                mark: ColumnOrStr = ".") -> Column:
    """A locale number that must be whole, as bigint; NULL if it has a
    non-zero fraction, does not parse or overflows.

    One anchored regular expression both validates the text and captures
    its integer digits (a fraction of zeros is allowed).
    """
    stripped = strip_chars(col, group_chars)
    q = _quoted(mark)
    whole = F.concat(F.lit(r"\A([0-9]+)(?:"), q, F.lit(r"0*)?\z"))
    zero = F.concat(F.lit(r"\A"), q, F.lit(r"0+\z"))
    digits = F.call_function("regexp_extract", stripped, whole, F.lit(1))
    return F.when(digits != "", digits.try_cast("bigint")).when(
        F.regexp_like(stripped, zero), F.lit(0).cast("bigint"))


def parse_digits(col: ColumnOrStr, delete_chars: str = "") -> Column:
    """Text that is ASCII digits only (after deleting ``delete_chars``) as
    bigint; anything else or an overflow gives NULL."""
    c = strip_chars(col, delete_chars) if delete_chars else _col(col)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def truncate_to_int(col: ColumnOrStr) -> Column:
    """Digits with an optional fraction, cut to a 32-bit integer.

    ``12.7`` gives 12; padded, signed, grouped or out-of-range text and a
    point without digits after it give NULL.
    """
    c = _col(col)
    whole = F.regexp_extract(c, r"\A([0-9]+)", 1)
    return F.when(c.rlike(WHOLE_PATTERN), whole.try_cast("int"))


def int_digits(normalized: ColumnOrStr) -> Column:
    """Characters before the point (all of them without a point)."""
    return F.length(F.split_part(_col(normalized), F.lit("."), F.lit(1)))


def frac_digits(normalized: ColumnOrStr) -> Column:
    """Characters after the point (0 without a point)."""
    return F.length(F.split_part(_col(normalized), F.lit("."), F.lit(2)))


def check_shape(precision: int, scale: int) -> None:
    if not (1 <= precision <= MAX_PRECISION) or not (0 <= scale <= precision):
        raise ValueError(
            f"decimal({precision},{scale}) is not a valid Spark decimal type; "
            f"precision must be 1..{MAX_PRECISION} and scale 0..precision"
        )


def shape_from_digits(max_int: int | None, max_frac: int | None) -> tuple[int, int]:
    """Decimal shape from measured digit maxima; ``(10, 0)`` with no data."""
    if max_int is None and max_frac is None:
        return 10, 0
    scale = int(max_frac or 0)
    precision = int(max_int or 0) + scale
    if precision > MAX_PRECISION:
        raise ValueError(
            f"measured decimal precision {precision} exceeds {MAX_PRECISION}"
        )
    return max(precision, 1), scale


def decimal_text(value: ColumnOrStr) -> Column:
    """A decimal printed as plain text with exactly its scale's fraction digits."""
    return _col(value).cast("string")

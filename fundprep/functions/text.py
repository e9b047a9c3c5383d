"""Word-level text cleaning as native Spark expressions.

Title folding runs as higher-order functions (``split`` / ``transform`` /
``array_join``) inside the JVM; there is no Python per value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundprep.functions.numbers import ColumnOrStr, _col

# A run of cased letters (upper, lower or title case) or a run of anything else.
LETTER_RUNS = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
CASED_LETTER = r"\A[\p{Lu}\p{Ll}\p{Lt}]"
DECIMAL_DIGIT = r"\p{Nd}"


def contains_digit(col: ColumnOrStr) -> Column:
    """True if the text holds a Unicode decimal digit (category Nd).

    Superscripts and other numerals are not decimal digits. NULL stays NULL.
    """
    return _col(col).rlike(DECIMAL_DIGIT)


def title_word(word: Column) -> Column:
    """Python-style ``str.title`` of one word: every maximal run of cased
    letters gets an upper-case first letter and lower-case rest; other
    characters are kept. ``FTSE/JSE`` gives ``Ftse/Jse``."""
    runs = F.regexp_extract_all(word, F.lit(LETTER_RUNS), 0)
    folded = F.transform(
        runs, lambda r: F.when(r.rlike(CASED_LETTER), F.initcap(r)).otherwise(r)
    )
    return F.array_join(folded, "")


def title_fold(col: ColumnOrStr, cap_length: int = 3, sep: str = " ") -> Column:
    """Title-case each word unless it is short or holds a digit.

    The text is split on every ``sep`` with empty words kept, so every
    separator survives. A word of at most ``cap_length`` characters, or one
    with a decimal digit, is left unchanged. NULL gives NULL, empty gives
    empty.
    """
    if not sep:
        raise ValueError("the word separator must not be empty")
    if cap_length < 0:
        raise ValueError("cap_length must be at least 0")
    words = F.split(_col(col), re.escape(sep), -1)
    folded = F.transform(
        words,
        lambda w: F.when(
            (F.length(w) <= cap_length) | w.rlike(DECIMAL_DIGIT), w
        ).otherwise(title_word(w)),
    )
    return F.array_join(folded, sep)


def squeeze_spaces(col: ColumnOrStr) -> Column:
    """Runs of spaces made one space, then both ends trimmed."""
    return F.trim(F.regexp_replace(_col(col), " +", " "))


def squeeze_whitespace(col: ColumnOrStr) -> Column:
    """Runs of white space made one space, then both ends trimmed."""
    return F.trim(F.regexp_replace(_col(col), r"\s+", " "))


def upper_trim(col: ColumnOrStr) -> Column:
    return F.upper(F.trim(_col(col)))

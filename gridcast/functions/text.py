"""Text cells as staged from web pages: control characters and numbers."""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters U+0001 to U+001F, which the page tables leave around cell text.
CONTROL_CHARS = "[\\x01-\\x1F]"

# The patterns end in \\z because $ would also match before a last line break.

# A decimal number with an optional sign, fraction and exponent; text such as
# "--", "na", "" or "12 yds" is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An optional sign and decimal digits only ("3.0" and "wk3" are not integers).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Delete every character U+0001-U+001F; spaces and case are kept."""
    return F.regexp_replace(_col(c), CONTROL_CHARS, "")


def trim_spaces(c: Column | str) -> Column:
    """Trim ASCII spaces only (tabs and line breaks stay)."""
    return F.trim(_col(c))


def parse_number(c: Column | str) -> Column:
    """A stat cell as double: the text after trimming spaces when it is a
    number, else NULL ('--', '', 'na', NULL and other text)."""
    t = trim_spaces(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def parse_whole(c: Column | str) -> Column:
    """A count cell as int: a number whose value is whole, else NULL."""
    d = parse_number(c)
    return F.when((d == F.floor(d)) & (F.abs(d) < 2147483648.0), d.cast("int"))


def parse_integer_text(c: Column | str, trim: bool = True) -> Column:
    """Integer text (optional sign and digits only) as int, else NULL."""
    t = trim_spaces(c) if trim else _col(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def normalise_name(c: Column | str) -> Column:
    """Display name for comparison: control characters removed, trimmed,
    Unicode NFC (an Arrow-batched helper; Spark SQL has no normaliser), inner
    white space collapsed to one space; case kept."""
    t = _nfc(strip_control(c))
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def strip_space(c: Column | str) -> Column:
    """Trim leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_page_number(c: Column | str) -> Column:
    """A page cell as double: its text without surrounding white space when
    that is a number, else NULL."""
    t = strip_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def team_code(c: Column | str) -> Column:
    """A team for comparison: control characters removed, trimmed, upper case."""
    return F.upper(F.trim(strip_control(c)))

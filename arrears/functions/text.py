"""Text clean-up expressions: white-space stripping and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a value, the Unicode white-space set:
# tab, newline, vertical tab, form feed, carriage return, the information
# separators U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.  Written as a Java regex class.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_STRIP_PATTERN = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# The category name a stripped loan category must equal, case included.
PERSONAL_LOAN = "Personal_Loan"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space from both ends; inner text and case are kept."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def is_personal_category(c: Column, category: str = PERSONAL_LOAN) -> Column:
    """True when the stripped category equals ``category`` exactly; null stays null."""
    return strip_ws(c) == F.lit(category)


def normalise_name(c: Column) -> Column:
    """Strip, lower-case, and turn each inner run of spaces or underscores into one '_'.

    'Silver Fern' and 'SILVER_FERN ' both become 'silver_fern'.
    """
    return F.regexp_replace(F.lower(strip_ws(c)), r"[ _]+", "_")


def normalise_category(c: Column) -> Column:
    """Strip and lower-case a borrower category."""
    return F.lower(strip_ws(c))

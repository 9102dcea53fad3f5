"""Typed reads of decoded JSON members: integer amounts and day-month-year dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrears.functions.json import is_json_float, is_json_integer, is_json_string
from arrears.functions.text import WHITESPACE_CLASS, strip_ws

# Integer text: optional sign and ASCII digits, white space allowed around it.
_INTEGER_TEXT = rf"\A{WHITESPACE_CLASS}*[+-]?[0-9]+{WHITESPACE_CLASS}*\z"

# Day-month-year text with a 1-2 digit day and month and a 4-digit year.
_DMY = r"\A([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"


def to_amount(v: Column) -> Column:
    """Integer amount of a variant member, or null when it is not one.

    Accepted: a JSON integer; a JSON float, truncated toward zero after being
    read as a double; a JSON string of an optional sign and digits with white
    space around it.  JSON null, booleans, other strings ('490.7'), arrays,
    objects and values outside the ``bigint`` range give null.
    """
    text = F.variant_get(v, "$", "string")
    return (
        F.when(is_json_integer(v), F.try_variant_get(v, "$", "bigint"))
        .when(is_json_float(v), F.try_variant_get(v, "$", "double").try_cast("bigint"))
        .when(is_json_string(v) & text.rlike(_INTEGER_TEXT), strip_ws(text).try_cast("bigint"))
    )


def parse_dmy(text: Column) -> Column:
    """Date from 'd-m-yyyy' text after stripping white space; null unless a real date."""
    s = strip_ws(text)
    day = F.regexp_extract(s, _DMY, 1)
    month = F.regexp_extract(s, _DMY, 2)
    year = F.regexp_extract(s, _DMY, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(s.rlike(_DMY) & (year != "0000"), F.try_to_date(iso, "yyyy-MM-dd"))

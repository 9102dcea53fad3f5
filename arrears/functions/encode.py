"""JSON encoding of typed rows into wire messages.

Messages are written the way a standard JSON encoder writes them with ASCII
output: ', ' and ': ' separators, short escapes for quote, backslash and the
common control characters, and a lowercase ``\\uXXXX`` escape for every other
control or non-ASCII character (UTF-16 code units, so characters outside the
basic plane become surrogate pairs).  Every key is always written; a null value
is written as JSON null, so positions never shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printable ASCII other than quote and backslash needs no escaping.
_PLAIN_ASCII = r"\A[ !#-\[\]-~]*\z"

# Short escapes of a standard JSON encoder, by character code.
_SHORT_ESCAPES = {34: '\\"', 92: "\\\\", 8: "\\b", 12: "\\f", 10: "\\n", 13: "\\r", 9: "\\t"}


def _escape_unit(unit_hex: Column) -> Column:
    code = F.conv(unit_hex, 16, 10).cast("int")
    out = None
    for char_code, escape in _SHORT_ESCAPES.items():
        out = (F.when(code == char_code, F.lit(escape)) if out is None
               else out.when(code == char_code, F.lit(escape)))
    return (out.when((code < 32) | (code > 126), F.concat(F.lit("\\u"), F.lower(unit_hex)))
            .otherwise(F.call_function("chr", code)))


def json_string(c: Column) -> Column:
    """A string column as JSON text (quoted and escaped), or ``null``."""
    units = F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    escaped = F.array_join(F.transform(units, _escape_unit), "")
    body = F.when(c.rlike(_PLAIN_ASCII), c).otherwise(escaped)
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def json_integer(c: Column) -> Column:
    return F.coalesce(c.cast("bigint").cast("string"), F.lit("null"))


def json_dmy_date(c: Column) -> Column:
    """A date as 'dd-MM-yyyy' JSON text, or ``null``."""
    return json_string(F.date_format(c, "dd-MM-yyyy"))


def json_object(members: list[tuple[str, Column]]) -> Column:
    """Concatenate already-encoded member values into one JSON object text."""
    parts: list[Column] = [F.lit("{")]
    for i, (key, encoded) in enumerate(members):
        prefix = ("" if i == 0 else ", ") + '"' + key + '": '
        parts += [F.lit(prefix), encoded]
    parts.append(F.lit("}"))
    return F.concat(*parts)

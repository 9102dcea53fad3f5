'''Positional JSON decoding.

Feed messages are JSON objects whose keys are not trusted: values are bound by
position.  A message is read twice by Spark's JSON reader in one expression:
once into ``map<string,string>``, which gives each member's text (a string's
decoded content, other JSON re-encoded, with numbers such as ``490.70`` as
written), and once into ``map<string,variant>``, which
keeps each member's JSON type.  Both maps list members in document order,
duplicates included.  A repeated key is then merged the way a JSON object maps
keys to values: the member keeps the position of the key's first appearance
and takes the value of its last.

A decoded message is ``struct<texts: array<string>, values: array<variant>>``,
null when the text is not exactly one JSON object.
'''

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader options: strict JSON.  Spark accepts single-quoted strings by default.
_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# A number outside of strings, and what lies before it since the last one.  Text that is
# no JSON number, such as 007, stays as it is, so that the reader rejects it.
_NUMBER = (r'\G([^"0-9\-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9\-]*+)*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?![0-9.eE+\-])')
# Begins a number that is read as a string (a character for private use).
_MARK = "\ue000"

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse_object(text: Column, with_texts: bool = True) -> Column:
    """Readings of a message: ``struct<t: map<string,string>, v: map<string,variant>>``.

    Without ``with_texts`` only the typed reading is made (``t`` is null):
    consumers that read strings and typed amounts need nothing more, and the
    message is parsed once instead of twice.
    """
    texts = _text_members(text) if with_texts else F.lit(None).cast("map<string,string>")
    return F.struct(texts.alias("t"), _only_object(text, text, "variant").alias("v"))


def _text_members(text: Column) -> Column:
    """The text reading: members with their numbers marked, see ``_as_written``."""
    return _only_object(text, F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"'), "string")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _only_object(text: Column, marked: Column, kind: str) -> Column:
    """The members of the only value in ``marked``, a form of ``text``; null if more follows it.

    The reader stops after the first value, so the text is read as the first
    part of a list of two.  The second part is an object whose key is the text's
    own digest: no text can hold it, so one that closes the list early, to hide
    what follows, gives a list with another end.
    """
    digest = F.sha2(text, 256)
    listed = F.concat(F.lit("["), marked, F.lit(', {"'), digest, F.lit('":null}]'))
    values = F.from_json(listed, f"array<map<string,{kind}>>", _JSON_OPTIONS)
    return _once(values, lambda v: F.when(
        (F.size(v) == 2) & F.map_contains_key(F.get(v, 1), digest), F.get(v, 0)))


def _as_written(member: Column) -> Column:
    """A member's text with its numbers, and those nested in it, back in their own form."""
    nested = F.regexp_replace(member, f'"{_MARK}([^"]*)"', "$1")
    return F.replace(F.when(F.contains(member, F.lit(f'"{_MARK}')), nested).otherwise(member), F.lit(_MARK), F.lit(""))


def _by_key(keys: Column, members: Column) -> Column:
    """``members`` with a repeated key merged: at its first position, with its last value."""
    n = F.size(keys)
    firsts = F.filter(
        F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("pos"))),
        lambda e: F.array_position(keys, e["key"]) == e["pos"] + 1)
    merged = F.transform(firsts, lambda e: F.get(
        members, (n - F.array_position(F.reverse(keys), e["key"])).cast("int")))
    return F.when(F.size(F.array_distinct(keys)) == n, members).otherwise(merged)


def object_members(parsed: Column, text: Column, with_texts: bool = True) -> Column:
    """Member texts and values in document order from ``parse_object``'s struct.

    Null when ``text`` is not exactly one JSON object.  A repeated key counts
    once, at its first position with its last value.  A JSON null member has a
    null text and a variant null value.  Without ``with_texts`` the texts are
    null and ``entry_text`` renders each value from its typed reading.
    """
    return _once(parsed, lambda p: _members(p["t"], p["v"], with_texts))


def _members(texts_map: Column, values_map: Column, with_texts: bool) -> Column:
    keys = F.map_keys(values_map)
    texts = (_by_key(keys, F.transform(F.map_values(texts_map), _as_written)) if with_texts
             else F.lit(None).cast("array<string>"))
    members = F.struct(texts.alias("texts"), _by_key(keys, F.map_values(values_map)).alias("values"))
    parsed_ok = values_map.isNotNull()
    if with_texts:
        parsed_ok = parsed_ok & texts_map.isNotNull()
    return F.when(parsed_ok, members)


def json_entries(text: Column) -> Column:
    """``object_members`` of ``text`` in one expression (see ``object_members``)."""
    return object_members(parse_object(text), text)


def member_count(entries: Column) -> Column:
    return F.size(entries["values"])


def variant_text(v: Column) -> Column:
    """A member's text from its typed reading: a string's content, other JSON re-encoded."""
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(json_type(v) == "STRING", F.variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def entry_text(entries: Column, position: int) -> Column:
    """The text of the member at 1-based ``position``; null when absent or JSON null.

    Taken from the text reading when it was made, else from the typed reading
    (identical for strings; numbers may be re-encoded, e.g. ``8000.0`` as ``8000``).
    """
    return F.coalesce(F.get(entries["texts"], position - 1),
                      variant_text(F.get(entries["values"], position - 1)))


def entry_value(entries: Column, position: int) -> Column:
    """The variant value at 1-based ``position``; null when absent."""
    return F.get(entries["values"], position - 1)


def json_type(v: Column) -> Column:
    """Spark's name for a variant's type: STRING, BIGINT, DECIMAL(4,1), VOID, ..."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_json_integer(v: Column) -> Column:
    return json_type(v).isin(*_INTEGER_TYPES)


def is_json_float(v: Column) -> Column:
    t = json_type(v)
    return t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def json_values(text: Column) -> Column:
    """``array<string>`` of a JSON object's member texts in document order, keys dropped.

    Only the text reading is made, since the types of the members don't matter.
    """
    return _once(_text_members(text), lambda members: F.when(
        members.isNotNull(), _by_key(F.map_keys(members), F.transform(F.map_values(members), _as_written))))

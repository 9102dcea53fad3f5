"""A brute-force decoder of feed messages in plain Python, for tests.

It applies the decoding rules with Python's ``json`` module: keys are ignored,
a repeated key keeps its first position and its last value.
"""

import datetime as dt
import json
import re

import pyarrow.parquet as pq

# The white space a string strip removes: the Unicode white-space characters
# plus the information separators U+001C-U+001F.
WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
      + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")
assert set(WS) == {chr(c) for c in range(0x110000) if chr(c).isspace()} | set("\x1c\x1d\x1e\x1f")


def py_values(text):
    """Values of one JSON object; a dict keeps a repeated key's first position and last value."""
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return None
    return list(obj.values()) if isinstance(obj, dict) else None


def py_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (list, dict)):
        return json.dumps(v, separators=(",", ":"))
    return v


def py_amount(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, float):
        try:
            v = int(v)
        except (ValueError, OverflowError):
            return None
    if isinstance(v, str):
        s = v.strip(WS)
        if not re.fullmatch(r"[+-]?[0-9]+", s):
            return None
        v = int(s)
    if isinstance(v, int):
        return v if -2 ** 63 <= v < 2 ** 63 else None
    return None


def py_dmy(v):
    if not isinstance(v, str):
        return None
    m = re.fullmatch(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", v.strip(WS))
    if not m:
        return None
    try:
        return dt.date(int(m[3]), int(m[2]), int(m[1]))
    except ValueError:
        return None


def py_card_reason(vals):
    if vals is None:
        return "not_json"
    if len(vals) != 8:
        return "field_count"
    if not isinstance(vals[0], str):
        return "bad_customer_id"
    if any(py_amount(vals[i]) is None for i in (3, 4, 6)):
        return "bad_amount"
    return None


def py_loan_reason(vals):
    if vals is None:
        return "not_json"
    if len(vals) != 7:
        return "field_count"
    if not isinstance(vals[0], str):
        return "bad_customer_id"
    personal = isinstance(vals[3], str) and vals[3].strip(WS) == "Personal_Loan"
    if personal and py_dmy(vals[4]) is None:
        return "bad_due_date"
    return None


def feed_rows(folder, name, columns=("msg_id", "data")):
    t = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*[t.column(c).to_pylist() for c in columns]))

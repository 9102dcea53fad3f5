"""Positional decoding, validation and encoding of feed messages, against a brute-force decoder.

The brute-force decoder below is plain Python ``json`` with the same rules:
keys are ignored, a repeated key keeps its first position and last value.
"""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arrears.functions.encode import json_string
from arrears.functions.json import json_values
from arrears.operators import messages as M
from arrears.plans import feeds as FP
from arrears.sources import feeds

from brute import (feed_rows, py_amount, py_card_reason, py_dmy, py_loan_reason, py_text,
                   py_values)


def _feed_rows(folder, name):
    return feed_rows(folder, name)


# Made-up messages covering the decoding edge cases.
EDGE_MESSAGES = [
    '{"a": 1}}', '{"a": 1} x}', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 490.70, "b": 1e3, "c": -0, "d": "7.50"}',
    '{"a": "x", "b": 490.7, "c": 1e3, "d": null, "e": true, "f": [1, 2], "g": {"k": "v"}}',
    '{"a": 1, "b": 2, "a": 3}',
    '{"a": 1',
    '[1, 2]',
    '{"a": 1} trailing',
    "{'a': 1}",
    '  {"a": "\\u00e9\\t"}  ',
    '{}',
    '"text"',
    '',
]


def test_json_values_match_python_json(spark):
    df = spark.createDataFrame([(m,) for m in EDGE_MESSAGES], "data string")
    got = [r.v for r in df.select(json_values(F.col("data")).alias("v")).collect()]
    for text, values in zip(EDGE_MESSAGES, got):
        want = py_values(text)
        if want is None:
            assert values is None, text
        else:
            assert values is not None, text
            assert len(values) == len(want), text
            for g, w in zip(values, want):
                if isinstance(w, (int, float)) and not isinstance(w, bool):
                    assert float(g) == float(w)
                elif isinstance(w, (list, dict)):
                    assert json.loads(g) == w
                else:
                    assert g == py_text(w)


def raw_texts(text):
    """Member texts with numbers exactly as written; nested values as parsed objects."""
    try:
        obj = json.loads(text, parse_float=lambda x: ("number", x),
                         parse_int=lambda x: ("number", x), parse_constant=lambda x: ("number", x))
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for v in obj.values():
        if isinstance(v, tuple) and v[0] == "number":
            out.append(v[1])
        elif isinstance(v, (list, dict)):
            out.append(("nested", v))
        else:
            out.append(py_text(v))
    return out


def test_json_values_read_a_message_once(spark, capsys):
    # Texts made up for the test.
    df = spark.createDataFrame([('{"a": {"b": 1.0, "b": 2}, "c": 1.50}',), ('{"a": 007}',)], "data string").select(
        json_values(F.col("data")).alias("v"))
    assert [r.v for r in df.collect()] == [['{"b":1.0,"b":2}', "1.50"], None]
    df.explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_json_values_over_feeds_keep_text_as_written(spark, odd_dir, medium_dir):
    for folder in (odd_dir, medium_dir):
        got = {}
        for r in FP.json_values(spark, folder).collect():
            got.setdefault((r.source, r.msg_id), r.field_values)
        for source in ("card", "loan"):
            for mid, data in _feed_rows(folder, f"{source}_msgs"):
                want, values = raw_texts(data), got[(source, mid)]
                if want is None:
                    assert values is None, data
                    continue
                assert values is not None and len(values) == len(want), data
                for g, w in zip(values, want):
                    if isinstance(w, tuple):
                        assert json.loads(g) is not None
                    else:
                        assert g == w, data


def test_quarantine_reasons_match_brute_force(spark, odd_dir):
    got = Counter((r.source, r.msg_id, r.reason)
                  for r in FP.quarantine_bad_messages(spark, odd_dir).collect())
    want = Counter()
    for source, rule in (("card", py_card_reason), ("loan", py_loan_reason)):
        for mid, data in _feed_rows(odd_dir, f"{source}_msgs"):
            reason = rule(py_values(data))
            if reason:
                want[(source, mid, reason)] += 1
    assert got == want
    assert sum(want.values()) > 0


def test_amounts_match_integer_conversion(spark, odd_dir):
    got = Counter((r.msg_id, r.max_credit_limit, r.total_spent, r.cleared_amount, r.ok)
                  for r in FP.to_amount(spark, odd_dir).collect())
    want = Counter()
    for mid, data in _feed_rows(odd_dir, "card_msgs"):
        vals = py_values(data)
        if vals is not None and len(vals) == 8:
            a = tuple(py_amount(vals[i]) for i in (3, 4, 6))
            want[(mid, *a, None not in a)] += 1
    assert got == want


def test_amount_edge_cases(spark):
    # Made-up amount spellings.
    cases = ['490', '" 490 "', '"+490"', '"-7"', '490.7', '-3.5', '"490.7"', 'null', 'true',
             '"4 90"', '"abc"', '1e3', '99999999999999999999', '[1]']
    msgs = [f'{{"a": "c", "b": 1, "c": 1, "d": {c}, "e": 1, "f": 1, "g": 1, "h": 1}}'
            for c in cases]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(msgs)], "msg_id long, data string")
    got = {r.msg_id: r.max_credit_limit for r in M.card_amounts(df).collect()}
    assert [got[i] for i in range(len(cases))] == [py_amount(json.loads(c)) for c in cases]


def test_due_dates_match_strptime_rules(spark, odd_dir):
    got = Counter((r.msg_id, r.raw, r.due_date) for r in FP.parse_due_date(spark, odd_dir).collect())
    want = Counter()
    for mid, data in _feed_rows(odd_dir, "loan_msgs"):
        vals = py_values(data)
        if vals is not None and len(vals) >= 5:
            raw = vals[4] if vals[4] is None or isinstance(vals[4], str) else json.dumps(vals[4])
            want[(mid, raw, py_dmy(vals[4]))] += 1
    assert got == want


@pytest.mark.parametrize("text,expected", [
    ("5-2-2019", dt.date(2019, 2, 5)), ("05-02-2019", dt.date(2019, 2, 5)),
    (" 5-2-2019 ", dt.date(2019, 2, 5)), ("30-02-2019", None), ("2019-02-05", None),
    ("", None), ("pending", None), ("005-02-2019", None), ("5-2-19", None),
    ("29-02-2020", dt.date(2020, 2, 29)), ("　5-2-2019\t", dt.date(2019, 2, 5)),
])
def test_parse_dmy(spark, text, expected):
    from arrears.functions.values import parse_dmy
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_dmy(F.col("t")).alias("d")).first().d == expected


def test_json_string_matches_standard_encoder(spark):
    # Made-up strings with quotes, escapes, control, non-ASCII and astral characters.
    texts = ['plain', 'quote " and \\ backslash', 'tab\tnew\nline\r', '\x00\x1f\x7f',
             'café 　  ', 'emoji \U0001F600', '', '/slash/']
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = [r.j for r in df.select(json_string(F.col("t")).alias("j")).collect()]
    assert got == [json.dumps(t) for t in texts] + ["null"]


def test_published_card_messages_decode_back(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "card_feed")
    published = FP.publish_card_feed(spark, odd_dir, folder)
    stmts = spark.read.parquet(f"{odd_dir}/card_stmts.parquet")
    assert published.count() == stmts.count()
    first = published.orderBy("event_time").first().value
    assert list(json.loads(first).keys()) == ["Customer_id", "Relationship_no", "Card_type",
                                              "Max_credit_limit", "Total_Spent", "Cash_withdrawn",
                                              "Cleared_amount", "Last_date"]
    back = FP.decoded_statements(spark, folder)
    key = ["customer_id", "relationship_no", "card_type", "max_credit_limit", "total_spent",
           "cleared_amount", "event_time"]
    want = (stmts.where(F.col("max_credit_limit").isNotNull() & F.col("total_spent").isNotNull()
                        & F.col("cleared_amount").isNotNull()).select(*key))
    assert Counter(tuple(r) for r in back.select(*key).collect()) == \
        Counter(tuple(r) for r in want.collect())


def test_published_loan_messages_keep_padding(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "loan_feed")
    published = FP.publish_loan_feed(spark, odd_dir, folder)
    pays = spark.read.parquet(f"{odd_dir}/loan_pays.parquet")
    rows = published.collect()
    assert len(rows) == pays.count()
    cats = Counter(json.loads(r.value)["Loan_category"] for r in rows)
    assert cats == Counter(r.loan_category for r in pays.select("loan_category").collect())
    assert all(list(json.loads(r.value))[2] == "Load_id" for r in rows[:20])
    assert all(r.value.isascii() for r in rows)
    decoded = M.decode_loan_records(feeds.read_feed(spark, folder, layout="published"))
    assert decoded.where(F.col("reason") == "field_count").count() == 0

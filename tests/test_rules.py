"""Golden cases of the card and loan rules, and the month-mask form against brute force."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from arrears.functions import rules as R
from arrears.operators import detector as D
from arrears.operators import loans as L

CARD_CASES = [
    # limit, spent, cleared, short, maxed_unpaid, maxed_short, points
    (500, 490, 101, True, False, False, 1),
    (500, 500, 101, True, True, True, 3),
    (500, 500, 400, False, True, False, 1),
    (500, 500, 399, True, True, True, 3),
    (500, 500, 500, False, False, False, 0),
    (500, 400, 320, False, False, False, 0),
    (500, 400, 319, True, False, False, 1),
    (500, 600, 500, False, False, False, 0),
    (500, 0, 0, False, False, False, 0),
    (500, 100, 300, False, False, False, 0),
    # a reversal: negative cleared with positive spend is short
    (500, 100, -5, True, False, False, 1),
    # amounts large enough to overflow 5 x amount in 64 bits
    (9_000_000_000_000_000_000, 9_000_000_000_000_000_000, 1, True, True, True, 3),
]


def test_card_rules_golden_cases(spark):
    df = spark.createDataFrame([c[:3] for c in CARD_CASES], "limit long, spent long, cleared long")
    c = F.col
    got = df.select(
        R.short_payment(c("spent"), c("cleared")).alias("s"),
        R.maxed_unpaid(c("limit"), c("spent"), c("cleared")).alias("u"),
        R.maxed_short(c("limit"), c("spent"), c("cleared")).alias("m"),
        R.card_points(c("limit"), c("spent"), c("cleared")).alias("p")).collect()
    assert [tuple(r) for r in got] == [c[3:] for c in CARD_CASES]


def test_card_rules_null_amounts(spark):
    df = spark.createDataFrame([(None, 500, 100), (500, None, 100), (500, 500, None)],
                               "limit long, spent long, cleared long")
    c = F.col
    got = df.select(R.maxed_unpaid(c("limit"), c("spent"), c("cleared")).alias("u"),
                    R.maxed_short(c("limit"), c("spent"), c("cleared")).alias("m"),
                    R.card_points(c("limit"), c("spent"), c("cleared")).alias("p")).collect()
    assert all(r.u is None and r.m is None and r.p is None for r in got)


def brute_force_verdict(months, max_missed=2, max_run=1):
    """The rule as stated: sort, count rows, then leading, inner and trailing gaps."""
    m = sorted(months)
    missed = 12 - len(m)
    run = max([m[0] - 1, 12 - m[-1]] + [b - a - 1 for a, b in zip(m, m[1:])] + [0])
    verdict = missed if missed > max_missed else run if run > max_run else 0
    return missed, run, verdict


LOAN_CASES = [
    # months, missed, run, verdict, documented verdict
    (list(range(1, 13)), 0, 0, 0, 0),
    ([1, 5, 6, 7, 8, 9, 10, 11, 12], 3, 3, 3, 3),
    ([1, 2, 4, 5, 6, 8, 9, 10, 11, 12], 2, 1, 0, 0),
    ([12, 11, 10, 9, 8, 7, 4, 3, 2, 1], 2, 2, 2, 2),
    (list(range(3, 13)), 2, 2, 2, 2),
    (list(range(1, 11)), 2, 2, 2, 2),
    ([1, 3, 4, 6, 7, 8, 10, 11, 12], 3, 1, 3, 0),
    ([6], 11, 6, 11, 11),
    ([1] * 12, 0, 11, 11, 11),
    (list(range(1, 13)) + [12], -1, 0, 0, 0),
    ([1, 1, 3, 4, 6, 7, 8, 10, 11, 12], 2, 1, 0, 0),
    ([1, 3, 4, 6, 7, 9, 10, 12], 4, 1, 4, 4),
]


def _profile_rows(spark, groups):
    rows = [(i, m) for i, months in enumerate(groups) for m in months]
    df = spark.createDataFrame(rows, "g int, due_month int")
    return L.month_profile(df, ["g"])


def test_loan_verdict_golden_cases(spark):
    p = _profile_rows(spark, [c[0] for c in LOAN_CASES])
    j = L.judge_profile(F.col("n"), F.col("mask"))
    d = L.judge_profile(F.col("n"), F.col("mask"), R.DOCUMENTED_LOAN_RULES, distinct_months=True)
    got = {r.g: (r.missed, r.run, r.verdict, r.doc) for r in p.select(
        "g", j["missed_payments"].alias("missed"), j["longest_missed_run"].alias("run"),
        j["verdict"].alias("verdict"), d["verdict"].alias("doc")).collect()}
    assert [got[i] for i in range(len(LOAN_CASES))] == [c[1:] for c in LOAN_CASES]


def test_mask_form_equals_sorted_gaps_on_every_month_set(spark):
    sets = [list(s) for k in range(1, 13) for s in itertools.combinations(range(1, 13), k)]
    assert len(sets) == 4095
    p = _profile_rows(spark, sets)
    j = L.judge_profile(F.col("n"), F.col("mask"))
    got = {r.g: (r.missed, r.run, r.verdict) for r in p.select(
        "g", j["missed_payments"].alias("missed"), j["longest_missed_run"].alias("run"),
        j["verdict"].alias("verdict")).collect()}
    assert all(got[i] == brute_force_verdict(s) for i, s in enumerate(sets))


def _stmt(cid, limit, spent, cleared, t):
    return (cid, "R_1", "Visa", limit, spent, 10, cleared, dt.date(2019, 1, 31), t)


def _pay(cid, category, month, t, day=20):
    return (cid, "Student", "LN_1", category, dt.date(2019, month, day), 1000,
            dt.date(2019, month, day), t)


STMT_SCHEMA = ("customer_id string, relationship_no string, card_type string, "
               "max_credit_limit long, total_spent long, cash_withdrawn long, "
               "cleared_amount long, last_date date, event_time timestamp")
PAY_SCHEMA = ("customer_id string, customer_category string, loan_id string, "
              "loan_category string, due_date date, due_amount long, payment_date date, "
              "event_time timestamp")


def _report(spark, stmts, pays):
    card = spark.createDataFrame(stmts, STMT_SCHEMA)
    loan = spark.createDataFrame(pays, PAY_SCHEMA)
    typed = D.detect_defaulters(D.card_contributions(card), D.loan_contributions(loan), 60)
    rows = D.report_columns(typed, keep_window=True).collect()
    return sorted((r.window_start, r.Card_Defaulter_Fraud_points,
                   r.Personal_Loan_Defaulter_Consecutive_Missing, r.Both_Defaulters) for r in rows)


T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("case", ["R1", "R2", "R3", "R4", "R5", "R6", "R7"])
def test_report_golden_cases(spark, case):
    c1 = _stmt("CT1", 500, 490, 101, _at(1))
    c2 = _stmt("CT1", 500, 500, 101, _at(2))
    c3 = _stmt("CT1", 500, 500, 400, _at(3))
    c5 = _stmt("CT1", 500, 500, 500, _at(4))
    c7 = _stmt("CT1", 500, 400, 319, _at(5))
    l1 = [_pay("CT1", "Personal_Loan", m, _at(10)) for m in range(1, 13)]
    l2 = [_pay("CT1", " Personal_Loan ", m, _at(11)) for m in [1, 5, 6, 7, 8, 9, 10, 11, 12]]
    l4 = [_pay("CT1", "Personal_Loan", m, _at(12)) for m in [12, 11, 10, 9, 8, 7, 4, 3, 2, 1]]
    w0, w1 = T0, T0 + dt.timedelta(seconds=60)
    if case == "R1":
        got, want = _report(spark, [c1, c2], l2), [(w0, " 4fraud_points", " 3 missed", "Yes")]
    elif case == "R2":
        got, want = _report(spark, [c3], l1), [(w0, " 1fraud_points", "", "No")]
    elif case == "R3":
        got, want = _report(spark, [c5], l4), [(w0, "", " 2 missed", "No")]
    elif case == "R4":
        got, want = _report(spark, [c5], l1), []
    elif case == "R5":
        later = [p[:-1] + (p[-1] + dt.timedelta(seconds=60),) for p in l2]
        got = _report(spark, [c2], later)
        want = [(w0, " 3fraud_points", "", "No"), (w1, "", " 3 missed", "No")]
    elif case == "R6":
        medical = [_pay("CT1", "Medical_Loan", 6, _at(20))]
        got, want = _report(spark, [c7], medical), [(w0, " 1fraud_points", "", "No")]
    else:
        split = ([_pay("CT1", "Personal_Loan", m, _at(10)) for m in range(1, 9)]
                 + [_pay("CT1", "Personal_Loan", m, _at(70)) for m in range(9, 13)])
        got = _report(spark, [c5], split)
        want = [(w0, "", " 4 missed", "No"), (w1, "", " 8 missed", "No")]
    assert got == want


def test_personal_category_needs_exact_name_after_stripping(spark):
    # Made-up category spellings, padded with assorted white space.
    cats = ["Personal_Loan", " Personal_Loan ", "\tPersonal_Loan\n", "Personal_Loan　",
            " Personal_Loan", "Personal_Loan\x1c", "personal_loan", "PERSONAL_LOAN",
            "Personal Loan", "Personal_Loan_", None]
    df = spark.createDataFrame([(c,) for c in cats], "c string")
    from arrears.functions.text import is_personal_category
    got = [r.p for r in df.select(is_personal_category(F.col("c")).alias("p")).collect()]
    assert got == [True] * 6 + [False] * 4 + [None]

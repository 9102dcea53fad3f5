"""Properties: the fused detector equals a brute-force detector, the join form, and any partitioning."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arrears.operators import detector as D
from arrears.plans import landed
from brute import WS

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)
STMT_SCHEMA = ("customer_id string, relationship_no string, card_type string, "
               "max_credit_limit long, total_spent long, cash_withdrawn long, "
               "cleared_amount long, last_date date, event_time timestamp")
PAY_SCHEMA = ("customer_id string, customer_category string, loan_id string, "
              "loan_category string, due_date date, due_amount long, payment_date date, "
              "event_time timestamp")

customers = st.sampled_from(["CT1", "CT2", "ct1", "CT1 "])
seconds = st.integers(min_value=0, max_value=179)
amounts = st.one_of(st.none(), st.integers(min_value=-50, max_value=600))
limits = st.one_of(st.none(), st.sampled_from([400, 500]))
# Made-up category spellings, padded and misspelt, to exercise the personal-loan test.
categories = st.one_of(st.none(), st.sampled_from(
    ["Personal_Loan", " Personal_Loan\t", "Personal_Loan　", "personal_loan", "Home_Loan"]))
due_dates = st.one_of(st.none(), st.builds(lambda m, d: dt.date(2019, m, d),
                                           st.integers(1, 12), st.integers(1, 28)))
statements = st.tuples(customers, limits, amounts, amounts, seconds)
payments = st.tuples(customers, categories, due_dates, seconds)


def brute_detector(stmts, pays):
    points, months = {}, defaultdict(list)
    for cid, limit, spent, cleared, s in stmts:
        if None in (limit, spent, cleared):
            continue
        short = 5 * cleared < 4 * spent
        p = int(short) + int(spent == limit and cleared < spent) + int(spent == limit and short)
        key = (s // 60, cid)
        points[key] = points.get(key, 0) + p
    for cid, cat, due, s in pays:
        if cat is not None and cat.strip(WS) == "Personal_Loan" and due is not None:
            months[(s // 60, cid)].append(due.month)
    out = Counter()
    for key in set(points) | set(months):
        card, m = points.get(key), sorted(months.get(key, []))
        missed = 12 - len(m) if m else None
        run = max([m[0] - 1, 12 - m[-1]] + [b - a - 1 for a, b in zip(m, m[1:])] + [0]) if m else None
        verdict = 0 if not m else missed if missed > 2 else run if run > 1 else 0
        if (card or 0) > 0 or verdict > 0:
            start = T0 + dt.timedelta(seconds=60 * key[0])
            out[(start, key[1], card, missed, run, verdict, (card or 0) > 0 and verdict > 0)] += 1
    return out


def _frames(spark, stmts, pays):
    card = spark.createDataFrame(
        [(c, "R_1", "Visa", lim, sp, 1, cl, dt.date(2019, 1, 31), T0 + dt.timedelta(seconds=s))
         for c, lim, sp, cl, s in stmts], STMT_SCHEMA)
    loan = spark.createDataFrame(
        [(c, "S", "LN_1", cat, due, 1, due, T0 + dt.timedelta(seconds=s))
         for c, cat, due, s in pays], PAY_SCHEMA)
    return card, loan


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(statements, max_size=25), st.lists(payments, max_size=40))
def test_detector_equals_brute_force(spark, stmts, pays):
    card, loan = _frames(spark, stmts, pays)
    typed = D.detect_defaulters(D.card_contributions(card), D.loan_contributions(loan), 60)
    got = Counter((r.window_start, r.customer_id, r.card_points, r.missed_payments,
                   r.longest_missed_run, r.loan_verdict, r.is_both) for r in typed.collect())
    assert got == brute_detector(stmts, pays)


def test_fused_form_equals_join_form(spark, medium_dir):
    typed = landed.detect_defaulters_landed(spark, medium_dir)
    fused = Counter((r.window_start, r.customer_id,
                     r.card_points if (r.card_points or 0) > 0 else None,
                     r.loan_verdict if r.loan_verdict > 0 else None) for r in typed.collect())
    joined = Counter((r.window_start, r.customer_id, r.card_points, r.loan_verdict)
                     for r in landed.combine_defaulters(spark, medium_dir).collect())
    assert fused == joined


def test_result_ignores_row_order_and_partitioning(spark, medium_dir):
    stmts = spark.read.parquet(f"{medium_dir}/card_stmts.parquet")
    pays = spark.read.parquet(f"{medium_dir}/loan_pays.parquet")
    base = D.detect_defaulters(D.card_contributions(stmts), D.loan_contributions(pays), 60)
    shuffled = D.detect_defaulters(
        D.card_contributions(stmts.repartition(7).orderBy(F.rand(3))),
        D.loan_contributions(pays.repartition(5, "loan_id")), 60)
    assert Counter(tuple(r) for r in base.collect()) == Counter(tuple(r) for r in shuffled.collect())

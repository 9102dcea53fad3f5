"""Jobs on debts, loan years and thresholds that no reference SQL covers, and their odd cases."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from arrears.functions import rules as R
from arrears.operators import cards, debts, detector, loan_years, overlap, thresholds
from arrears.plans import feeds, landed, loads, portfolio
from arrears.sources import tables as T


def test_thresholds_count_what_the_detector_flags(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = {(r.repay_percent, r.allowed_missed, r.allowed_run): r for r in portfolio.threshold_impact(spark, folder).collect()}
        assert len(rows) == 6 * 6 * 3
        stmts, pays = T.card_stmts(spark, folder), T.loan_pays(spark, folder)
        for percent, missed, run in ((80, 2, 1), (50, 6, 3), (100, 1, 2)):
            flagged = detector.detect_defaulters(detector.card_contributions(stmts, R.CardRules(percent, 100)), detector.loan_contributions(pays),
                                                 loan_rules=R.LoanRules(missed, run)).cache()
            r = rows[percent, missed, run]
            assert (r.card_flags, r.loan_flags, r.both_flags, r.customers) == (
                flagged.where("card_points > 0").count(), flagged.where("loan_verdict > 0").count(), flagged.where("is_both").count(),
                flagged.select("customer_id").distinct().count())
    assert thresholds.threshold_impact(stmts.limit(0), pays.limit(0)).where("customers = 0 and card_flags = 0").count() == 108


def test_forecast_minimises_the_stated_loss(spark, small_dir):
    missed = loan_years.missed_months(T.loan_accounts(spark, small_dir), T.loan_pays(spark, small_dir)).cache()
    model = loan_years.fit_missed_payments(missed)
    masks = [r.missed for r in missed.collect()]

    def loss(w, b):
        total = 0.0
        for mask in masks:
            p = 1 / (1 + math.exp(-(b + sum(w[k] for k in range(6) if mask >> k & 1))))
            total -= math.log(p if mask >> 6 & 7 else 1 - p)
        return total / len(masks) + 0.005 * sum(x * x for x in w)
    w, b = list(model.coefficients), model.intercept
    best = loss(w, b)
    for k in range(6):
        for step in (-1e-3, 1e-3):
            assert loss([x + step * (i == k) for i, x in enumerate(w)], b) >= best
    assert min(loss(w, b - 1e-3), loss(w, b + 1e-3)) >= best
    forecast = portfolio.missed_payment_forecast(spark, small_dir)
    for r in forecast.join(missed, ["loan_id", "customer_id"]).collect():
        assert r.probability == pytest.approx(1 / (1 + math.exp(-(b + sum(w[k] for k in range(6) if r.missed >> (k + 3) & 1)))), abs=1e-6)
        assert r.missed_later == (r.missed >> 9 > 0)
    quality = loan_years.forecast_quality(forecast).first()
    assert quality.loans == len(masks) and quality.brier_score < quality.brier_of_mean


def test_forecast_of_loans_that_all_pay(spark):
    missed = spark.createDataFrame([("a", "c", 0), ("b", "c", 1)], "loan_id string, customer_id string, missed int")
    assert [r.probability for r in loan_years.forecast_missed_payments(missed, loan_years.fit_missed_payments(missed)).collect()] == [0, 0]


def test_sketches_count_customers_across_periods(spark, medium_dir):
    flagged = defaultdict(set)
    for r in landed.detect_defaulters_landed(spark, medium_dir).select(F.unix_seconds("window_start").alias("at"), "customer_id").collect():
        flagged[r.at // 3600].add(r.customer_id)
    hours = sorted(flagged)
    rows = {int(r.period_start.timestamp()) // 3600: r for r in portfolio.returning_defaulters(spark, medium_dir).collect()}
    assert sorted(rows) == hours and len(hours) > 2
    for before, hour in zip([None, *hours], hours):  # fewer customers than a sketch has entries: exact
        both = len(flagged[hour] & flagged.get(before, set()))
        assert (rows[hour].customers, rows[hour].returning, rows[hour].others) == (len(flagged[hour]), both, len(flagged[hour]) - both)
    sketches = overlap.period_sketches(landed.detect_defaulters_landed(spark, medium_dir))
    hour = F.unix_seconds("period_start") / 3600
    got = overlap.customers_in_both(sketches, hour <= hours[1], hour >= hours[-2]).first()
    early, late = flagged[hours[0]] | flagged[hours[1]], flagged[hours[-2]] | flagged[hours[-1]]
    assert tuple(got) == (len(early), len(late), len(early & late), len(early | late))
    assert tuple(overlap.customers_in_both(sketches, hour < 0, hour >= 0).first())[0] in (None, 0)


def test_ranks_share_numbers(spark):
    amounts = [0, 0, 5, 7, 7, 511, 512, 513, 1024, 10 ** 12, 10 ** 12 + 1, 10 ** 12 + 1, 1023, 1025]
    found = debts.ranked(spark.createDataFrame([(a,) for a in amounts], "amount long"), "amount", "place").collect()
    assert sorted(map(tuple, found)) == sorted((a, 1 + sum(b > a for b in amounts)) for a in amounts)


def test_worklist_reports_statements_of_unknown_accounts(spark, odd_dir):
    seen = Observation()
    portfolio.collections_worklist(spark, odd_dir, seen).collect()
    known = T.card_accounts(spark, odd_dir)
    assert seen.get["unknown_account_statements"] == landed.C.latest_statements(T.card_stmts(spark, odd_dir)).join(
        known, "relationship_no", "left_anti").count()


def test_loads_count_once_in_any_order_and_split(spark, odd_dir):
    stmts, pays = (T.read_table(spark, odd_dir, a).unionByName(T.read_table(spark, odd_dir, f"{a}_next")) for a in ("card_stmts", "loan_pays"))
    whole = Counter(map(tuple, loads.incremental_all_time(spark, odd_dir).collect()))
    thirds = F.pmod(F.xxhash64("event_time"), F.lit(3))
    table = "sums_in_thirds"
    for k, is_new in ((2, True), (0, True), (2, False), (1, True), (1, False)):
        assert loads.take_in_load(spark, table, f"third '{k}'", stmts.where(thirds == k), pays.where(thirds == k)) == is_new
    assert Counter(map(tuple, loads.all_time_verdicts(spark, table).collect())) == whole


def test_a_load_that_fails_is_taken_in_later(spark, odd_dir):
    stmts, pays = T.card_stmts(spark, odd_dir), T.loan_pays(spark, odd_dir)
    broken = stmts.withColumn("total_spent", F.raise_error(F.lit("the disk is full")).cast("long"))
    with pytest.raises(Exception, match="the disk is full"):
        loads.take_in_load(spark, "sums_after_failure", "first", broken, pays)
    assert loads.take_in_load(spark, "sums_after_failure", "first", stmts, pays)
    assert Counter(map(tuple, loads.all_time_verdicts(spark, "sums_after_failure").collect())) == Counter(
        map(tuple, landed.defaulters_all_time(spark, odd_dir).collect()))


def _statement(customer, minute, spent, cleared):
    return (customer, "R", "x", 500, spent, 0, cleared, dt.date(2019, 1, 31), dt.datetime(2024, 1, 1 + minute // 1440, minute // 60 % 24, minute % 60))


def test_merges_report_changes_once_and_retract(spark):
    """Made-up rows: payments that land later clear a customer on a day of their own."""
    pays = [("C1", "x", "L1", "Personal_Loan", dt.date(2019, m, 5), 10, dt.date(2019, m, 5), dt.datetime(2024, 1, 2)) for m in range(1, 13)]
    stmts = spark.createDataFrame([_statement("C2", 5, 100, 0)], T.CARD_STMTS)
    first, later = (spark.createDataFrame(rows, T.LOAN_PAYS) for rows in (pays[:6], pays[6:]))
    none, table = stmts.limit(0), "changing_windows"
    added = loads.merge_load(spark, table, none, first.limit(0), stmts, first).collect()
    assert sorted((r.customer_id, r.change, r.new_card_points, r.new_loan_verdict) for r in added) == [("C1", "add", None, 6), ("C2", "add", 1, 0)]
    changes = loads.merge_load(spark, table, stmts, first, none, later).collect()
    assert [(r.customer_id, r.change, r.old_loan_verdict, r.new_loan_verdict) for r in changes] == [("C1", "retract", 6, None)]
    assert [r.customer_id for r in spark.table(table).collect()] == ["C2"]
    assert loads.merge_load(spark, table, stmts, first, none, later).count() == 0
    again = spark.createDataFrame([_statement("C2", 5, 500, 0)], T.CARD_STMTS)
    changes = loads.merge_load(spark, table, stmts, first.unionByName(later), again, first.limit(0)).collect()
    assert [(r.change, r.old_card_points, r.new_card_points) for r in changes] == [("replace", 1, 4)]


def test_late_corrections_equal_two_runs_of_the_detector(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        got = {(r.window_start, r.customer_id): tuple(r)[2:] for r in feeds.late_report_corrections(spark, folder).collect()}
        in_time = feeds.drop_late_rows(spark, folder)
        judged = []
        for late in (False, True):
            sides = []
            for source, decode in (("card", landed.M.card_feed_contributions), ("loan", landed.M.loan_feed_contributions)):
                rows = decode(feeds._feed(spark, folder, f"{source}_msgs")).drop("on_time").distinct()
                kept = rows if late else rows.join(in_time.where(F.col("source") == source), "msg_id", "left_semi")
                sides.append(kept.withColumn("on_time", F.lit(None).cast("boolean")))
            found = defaultdict(lambda: (0, 0))
            found.update({(r.window_start, r.customer_id): (r.card_points or 0, r.loan_verdict) for r in detector.detect_defaulters(*sides).collect()})
            judged.append(found)
        streamed, corrected = judged
        want = {key: (streamed[key][0], corrected[key][0], streamed[key][1], corrected[key][1],
                      "add" if streamed[key] == (0, 0) else "retract" if corrected[key] == (0, 0) else "replace")
                for key in set(streamed) | set(corrected) if streamed[key] != corrected[key]}
        assert got == want


def test_latest_statements_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(cards, "_TASK_ROWS", 10)
    stmts = spark.range(200).select(
        F.concat(F.lit("R"), F.col("id") % 100).alias("relationship_no"), F.lit("C").alias("customer_id"),
        F.lit(10).alias("max_credit_limit"), F.col("id").alias("total_spent"), F.lit(0).alias("cleared_amount"),
        F.lit("2019-01-31").cast("date").alias("last_date"), F.timestamp_seconds("id").alias("event_time"))
    latest = cards.latest_statements(stmts).select("total_spent", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.total_spent for r in latest) == list(range(100, 200))
    assert len({r.task for r in latest}) > 10

"""How much the detector would flag under other thresholds, for all combinations in one pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions import rules as R
from arrears.functions.windows import DEFAULT_WINDOW_SECONDS, tumbling
from arrears.operators.loans import judge_profile, loan_due_months

REPAY_PERCENTS = (50, 60, 70, 80, 90, 100)
ALLOWED_MISSED = (1, 2, 3, 4, 5, 6)
ALLOWED_RUNS = (1, 2, 3)


def _bits(conditions: list[Column]) -> Column:
    """Bit k is set where condition k holds."""
    return reduce(Column.bitwiseOR, [F.when(c, F.lit(1 << k)).otherwise(F.lit(0)) for k, c in enumerate(conditions)])


def threshold_impact(stmts: DataFrame, pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Flagged groups and customers for every combination of thresholds.

    Which thresholds flag a customer in a window fits into two small bit masks, one
    for cards and one for loans.  Windows, and customers over all their windows,
    are counted by these masks, and the counts are then read for each of the
    combinations.
    """
    amounts = (F.col("max_credit_limit"), F.col("total_spent"), F.col("cleared_amount"))
    card_bits = _bits([F.coalesce(R.card_points(*amounts, R.CardRules(percent, 100)) > 0, F.lit(False)) for percent in REPAY_PERCENTS])
    cards = stmts.select("customer_id", "event_time", card_bits.alias("card"), F.lit(None).cast("int").alias("due_month"))
    months = loan_due_months(pays).select("customer_id", "event_time", F.lit(0).alias("card"), "due_month")
    groups = (cards.unionByName(months)
              .groupBy(tumbling(F.col("event_time"), window_seconds).alias("window"), "customer_id")
              .agg(F.bit_or("card").alias("card"), F.count("due_month").alias("n"), F.bit_or(R.month_bit(F.col("due_month"))).alias("mask")))
    judged = judge_profile(F.col("n"), F.col("mask"))
    loan_rules = [(missed, run) for missed in ALLOWED_MISSED for run in ALLOWED_RUNS]
    loan_bits = _bits([R.loan_verdict(judged["missed_payments"], judged["longest_missed_run"], R.LoanRules(*rule)) > 0 for rule in loan_rules])
    flagged = groups.select("customer_id", "card", loan_bits.alias("loan")).where("card > 0 or loan > 0")
    # The masks of a customer's windows are joined by OR: flagged in any window.
    by_customer = flagged.groupBy("customer_id").agg(F.bit_or("card").alias("card"), F.bit_or("loan").alias("loan"))
    counts = (flagged.groupBy("card", "loan").agg(F.count(F.lit(1)).alias("groups"), F.lit(0).alias("customers"))
              .unionByName(by_customer.groupBy("card", "loan").agg(F.lit(0).alias("groups"), F.count(F.lit(1)).alias("customers")))
              # A row that counts nothing keeps every combination in the result.
              .unionByName(stmts.sparkSession.range(1).select(*[F.lit(0).alias(c) for c in ("card", "loan", "groups", "customers")])))
    combinations = F.array(*[F.struct(F.lit(percent).alias("repay_percent"), F.lit(missed).alias("allowed_missed"), F.lit(run).alias("allowed_run"),
                                      F.lit(1 << i).alias("card_bit"), F.lit(1 << k).alias("loan_bit"))
                             for i, percent in enumerate(REPAY_PERCENTS) for k, (missed, run) in enumerate(loan_rules)])
    card_on = F.col("card").bitwiseAND(F.col("c.card_bit")) > 0
    loan_on = F.col("loan").bitwiseAND(F.col("c.loan_bit")) > 0

    def total(condition: Column, count: str) -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).cast("bigint")
    return (counts.withColumn("c", F.explode(combinations)).groupBy("c.repay_percent", "c.allowed_missed", "c.allowed_run")
            .agg(total(card_on, "groups").alias("card_flags"), total(loan_on, "groups").alias("loan_flags"),
                 total(card_on & loan_on, "groups").alias("both_flags"), total(card_on | loan_on, "customers").alias("customers")))

"""What customers owe, by account, month and customer, and how their payments get worse.

Statements are current ones (``cards.latest_statements``), at most one per account
and month, so an account's or a customer's rows by month grow with time only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from arrears.functions import rules as R
from arrears.operators.accounts import DEFAULT_YEAR, missing_instalments
from arrears.operators.cards import spread
from arrears.operators.loans import personal_loans


def month_number(month: Column) -> Column:
    """Months since the year 0 of a 'yyyy-MM' text or a date."""
    return (F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1)


def _unpaid() -> Column:
    """What a statement leaves unpaid, 0 if either amount is unknown."""
    return F.greatest(F.coalesce(F.col("total_spent") - F.col("cleared_amount"), F.lit(0)), F.lit(0))


def card_debt_ageing(latest: DataFrame, accounts: DataFrame, as_of: str = "2019-12") -> DataFrame:
    """What each account still owes when repayments settle its oldest spend first, by age of the debt.

    All repayments of an account are one sum, which covers its months from the
    earliest on.  A month's unsettled rest is therefore what the spend up to and
    including it exceeds that sum by, at most its own spend.  Ages are whole
    months up to the month ``as_of`` (later months have age 0).
    """
    account = Window.partitionBy("relationship_no")
    spend = F.greatest("total_spent", F.lit(0))
    paid = F.greatest(F.sum("cleared_amount").over(account), F.lit(0))
    upto = F.sum(spend).over(account.orderBy("stmt_month"))
    age = F.greatest(month_number(F.lit(as_of)) - month_number(F.col("stmt_month")), F.lit(0))
    rests = (latest.where(F.col("total_spent").isNotNull() & F.col("cleared_amount").isNotNull())
             .select("relationship_no", "stmt_month", F.least(age, F.lit(3)).alias("age"),
                     F.least(spend, F.greatest(upto - paid, F.lit(0))).alias("rest"))
             .where(F.col("rest") > 0))
    names = ["age_0", "age_1", "age_2", "age_3_up"]
    owing = (rests.groupBy("relationship_no")
             .agg(F.sum("rest").alias("owed"),
                  *[F.sum(F.when(F.col("age") == k, F.col("rest")).otherwise(0)).alias(name)
                    for k, name in enumerate(names)],
                  F.min("stmt_month").alias("oldest_month")))
    return (owing.join(accounts.select("relationship_no", "customer_id"), "relationship_no", "left")
            .select("relationship_no", "customer_id", "owed", *names, "oldest_month"))


def card_state_at_payment(latest: DataFrame, accounts: DataFrame, pays: DataFrame) -> DataFrame:
    """Each loan payment with the state of the payer's cards before the month of payment.

    A card's state is its last statement before that month.  Instead of joining
    payments with all earlier statements, every statement becomes a *change* of
    its holder's totals (itself less the one it replaces).  Changes are summed by
    customer and month, and a running total gives the state for each month in
    which the customer paid.  Payments then find their state by customer and
    month, which also splits a customer with a large share of the payments.
    """
    card = Window.partitionBy("relationship_no").orderBy("stmt_month")
    short = F.coalesce(R.short_payment(F.col("total_spent"), F.col("cleared_amount")), F.lit(False))
    measures = ["cards", "card_owed", "short_cards"]
    states = latest.select("relationship_no", "stmt_month", F.lit(1).alias("cards"), _unpaid().alias("card_owed"),
                           short.cast("int").alias("short_cards"))
    changes = (states.select("relationship_no", month_number(F.col("stmt_month")).alias("month"),
                             *[(F.col(m) - F.lag(m, 1, 0).over(card)).cast("bigint").alias(m) for m in measures])
               .join(accounts.select("relationship_no", "customer_id"), "relationship_no")
               .select("customer_id", "month", *measures, F.lit(False).alias("paying")))
    paid = pays.select("customer_id", "loan_id", "due_date", "payment_date",
                       month_number(F.col("payment_date").cast("string")).alias("month"))
    asked = (spread(paid.where(F.col("month").isNotNull()).select("customer_id", "month"), pays.count(), "customer_id", "month")
             .distinct()
             .select("customer_id", "month", *[F.lit(0).cast("bigint").alias(m) for m in measures],
                     F.lit(True).alias("paying")))
    earlier = (Window.partitionBy("customer_id").orderBy("month")
               .rangeBetween(Window.unboundedPreceding, -1))
    by_month = (changes.unionByName(asked).groupBy("customer_id", "month")
                .agg(*[F.sum(m).alias(m) for m in measures], F.max("paying").alias("paying")))
    known = (by_month.select("customer_id", "month", "paying",
                             *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(m) for m in measures])
             .where("paying").drop("paying"))
    return (paid.join(known, ["customer_id", "month"], "left")
            .select("customer_id", "loan_id", "due_date", "payment_date", *measures))


def worsening_customers(stmts: DataFrame, loans: DataFrame, pays: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """How far each customer went from short card payments to maxed-out cards to missed loan instalments.

    Every stage must lie in a later month than the one before it, and the earliest
    such month counts.  The first month of a stage depends on the one before, so
    a customer's different months of each kind are gathered, which are few, and
    followed in order.
    """
    limit, spent, cleared = (F.col(c) for c in ("max_credit_limit", "total_spent", "cleared_amount"))
    month = F.date_format("last_date", "yyyy-MM")
    none = F.lit(None).cast("string")
    cards = stmts.select("customer_id", F.when(R.short_payment(spent, cleared), month).alias("short"),
                         F.when(R.maxed_unpaid(limit, spent, cleared), month).alias("maxed"), none.alias("missed"))
    missed = personal_loans(missing_instalments(loans, pays, year)).select(
        "customer_id", none.alias("short"), none.alias("maxed"),
        F.format_string("%04d-%02d", F.lit(year), "month_no").alias("missed"))
    months = (cards.where(F.col("short").isNotNull() | F.col("maxed").isNotNull()).unionByName(missed)
              .groupBy("customer_id").agg(F.min("short").alias("short_month"), F.collect_set("maxed").alias("maxed"),
                                          F.collect_set("missed").alias("missed"))
              .where(F.col("short_month").isNotNull()))
    return (months
            .withColumn("maxed_month", F.array_min(F.filter("maxed", lambda m: m > F.col("short_month"))))
            .withColumn("missed_month", F.array_min(F.filter("missed", lambda m: m > F.col("maxed_month"))))
            .select("customer_id", (F.lit(1) + F.col("maxed_month").isNotNull().cast("int")
                                    + F.col("missed_month").isNotNull().cast("int")).alias("stage"),
                    "short_month", "maxed_month", "missed_month"))


def collections_worklist(latest: DataFrame, accounts: DataFrame, loans: DataFrame, pays: DataFrame,
                         year: int = DEFAULT_YEAR, observation: Observation | None = None) -> DataFrame:
    """What each customer owes on cards and loans, the largest debtors first in ``priority``.

    The debtor is the holder in the account books.  An ``observation`` receives
    ``unknown_account_statements``, the current statements that name no known account.
    """
    statements = latest.join(accounts.select("relationship_no", F.col("customer_id").alias("holder"),
                                             F.lit(True).alias("known")), "relationship_no", "left")
    if observation is not None:
        statements = statements.observe(observation, F.count_if(F.col("known").isNull()).alias("unknown_account_statements"))
    zero = F.lit(0).cast("bigint")
    cards = (statements.where(F.col("known") & (_unpaid() > 0))
             .select(F.col("holder").alias("customer_id"), _unpaid().alias("card_owed"), zero.alias("loan_owed"),
                     F.lit(1).alias("statement"), F.lit(0).alias("instalment"), F.col("stmt_month").alias("month")))
    instalments = (missing_instalments(loans, pays, year)
                   .join(loans.select("loan_id", F.coalesce("due_amount", F.lit(0)).alias("due_amount")), "loan_id")
                   .select("customer_id", zero.alias("card_owed"), F.col("due_amount").alias("loan_owed"),
                           F.lit(0).alias("statement"), F.lit(1).alias("instalment"),
                           F.format_string("%04d-%02d", F.lit(year), "month_no").alias("month")))
    owing = (cards.unionByName(instalments).groupBy("customer_id")
             .agg(F.sum("card_owed").alias("card_owed"), F.sum("loan_owed").alias("loan_owed"),
                  F.sum("statement").alias("unpaid_statements"), F.sum("instalment").alias("missed_instalments"),
                  F.min("month").alias("oldest_month"))
             .withColumn("total", F.col("card_owed") + F.col("loan_owed")))
    return ranked(owing, "total", "priority").select(
        "customer_id", "priority", "card_owed", "loan_owed", "unpaid_statements", "missed_instalments", "oldest_month")


def ranked(rows: DataFrame, amount: str, name: str) -> DataFrame:
    """Add ``name``: 1 and the number of rows with a larger ``amount`` (not negative).

    A ranking over one window would sort all rows in one task.  Amounts are
    counted and grouped by their nine leading binary digits instead, at most
    32,000 groups in the order of the amounts.  A row's rank is the rows in higher
    groups and those of its own group with a larger amount.
    """
    length = F.length(F.bin(amount))
    group = length * 512 + F.call_function("shiftright", F.col(amount), F.greatest(length - 9, F.lit(0)))
    counts = rows.groupBy(amount).agg(F.count(F.lit(1)).alias("n")).withColumn("group", group)

    def larger(window: Window) -> Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = (counts.groupBy("group").agg(F.sum("n").alias("n"))
              .select("group", larger(Window.orderBy(F.desc("group"))).alias("higher")))
    inside = counts.select(amount, "group", larger(Window.partitionBy("group").orderBy(F.desc(amount))).alias("above"))
    ranks = inside.join(groups, "group").select(amount, (F.col("higher") + F.col("above") + 1).alias(name))
    return rows.join(ranks, amount)

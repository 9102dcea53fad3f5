"""Personal-loan operators: due months, month profiles, verdicts and payment summaries.

Input is a payments frame with ``customer_id, customer_category, loan_id,
loan_category, due_date, due_amount, payment_date, event_time`` (the landed
table or decoded feed records).

A group's judgement needs only the number of its instalment rows and the set of
due months they cover, so groups are summarised as a *month profile*: a row
count ``n`` and a 12-bit month mask.  Both aggregate partially, so no group is
ever gathered into one task, however many rows it holds.  Outputs that must
list every row (month lists, per-payment gaps) are rebuilt from per-month row
counts, which are at most twelve per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import rules as R
from arrears.functions.text import is_personal_category, normalise_category
from arrears.functions.windows import DEFAULT_WINDOW_SECONDS, tumbling, window_bounds

# Rows rebuilt from a per-month count are generated in blocks of this many, so
# no single array ever holds more than this many elements.
_EXPLODE_BLOCK = 4096


def personal_loans(pays: DataFrame) -> DataFrame:
    """Rows whose stripped category equals 'Personal_Loan' exactly; null categories dropped."""
    return pays.where(is_personal_category(F.col("loan_category")))


def due_month_of(pays: DataFrame) -> DataFrame:
    """Every payment's due month (1-12), all categories; null when due_date is."""
    return pays.select("loan_id", "due_date", "event_time",
                       F.month("due_date").cast("int").alias("due_month"))


def loan_due_months(pays: DataFrame) -> DataFrame:
    """Personal-loan payments with a due date, as ``customer_id, loan_id, event_time, due_month``.

    The payment date plays no part: a late payment counts as paid.
    """
    return (personal_loans(pays).where(F.col("due_date").isNotNull())
            .select("customer_id", "loan_id", "event_time",
                    F.month("due_date").cast("int").alias("due_month")))


def windowed(due_months: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Add ``window_start, window_end`` of each row's event-time window."""
    w = tumbling(F.col("event_time"), window_seconds)
    return due_months.withColumn("window", w).select(
        *window_bounds(), *[c for c in due_months.columns])


def month_profile(due_months: DataFrame, keys: list[str],
                  month: str = "due_month") -> DataFrame:
    """Per group of ``keys``: row count ``n`` and month mask ``mask``."""
    return (due_months.groupBy(*keys)
            .agg(F.count(month).alias("n"),
                 F.bit_or(R.month_bit(F.col(month))).alias("mask")))


def judge_profile(n: Column, mask: Column, rules: R.LoanRules = R.DEFAULT_LOAN_RULES,
                  distinct_months: bool = False) -> dict[str, Column]:
    """``missed_payments``, ``longest_missed_run`` and ``verdict`` of a month profile.

    Rows are counted, so duplicates lower the missed count and it can go
    negative; with ``distinct_months`` the mask's month count is used instead.
    Missed and run are null for an empty group, whose verdict is 0.
    """
    count = R.months_in_mask(mask) if distinct_months else n
    has_rows = n > 0
    missed = F.when(has_rows, (F.lit(R.MONTHS_IN_YEAR) - count).cast("int"))
    run = F.when(has_rows, R.longest_run_from_mask(mask))
    verdict = F.coalesce(R.loan_verdict(missed, run, rules), F.lit(0)).cast("int")
    return {"missed_payments": missed, "longest_missed_run": run, "verdict": verdict}


def _group_keys() -> list[str]:
    return ["window_start", "window_end", "customer_id"]


def window_profile(pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Month profile of personal-loan rows per window and customer."""
    return month_profile(windowed(loan_due_months(pays), window_seconds), _group_keys())


def month_counts(pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Personal-loan rows per window, customer and due month (at most 12 rows per group)."""
    return (windowed(loan_due_months(pays), window_seconds)
            .groupBy(*_group_keys(), "due_month").agg(F.count(F.lit(1)).alias("rows")))


def collect_due_months(pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Each group's due months, one element per row, duplicates kept, in ascending order.

    Built from per-month counts, so only twelve (month, count) pairs are ever
    gathered per group before the list is expanded.
    """
    counts = month_counts(pays, window_seconds)
    return (counts.groupBy(*_group_keys())
            .agg(F.sort_array(F.collect_list(F.struct("due_month", "rows"))).alias("pairs"))
            .select(*_group_keys(),
                    F.flatten(F.transform("pairs", lambda p: F.array_repeat(
                        p["due_month"], p["rows"].cast("int")))).alias("months")))


def sort_months(pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """The month lists of ``collect_due_months`` in ascending order."""
    return collect_due_months(pays, window_seconds).select(
        "window_start", "customer_id", F.sort_array("months").alias("months"))


def missed_payments(pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """12 minus the personal-loan row count per window and customer."""
    p = window_profile(pays, window_seconds)
    j = judge_profile(F.col("n"), F.col("mask"))
    return p.select("window_start", "customer_id", j["missed_payments"].alias("missed_payments"))


def longest_missed_run(pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Longest run of consecutive months without a payment, leading and trailing included."""
    p = window_profile(pays, window_seconds)
    j = judge_profile(F.col("n"), F.col("mask"))
    return p.select("window_start", "customer_id",
                    j["longest_missed_run"].alias("longest_missed_run"))


def edge_month_gaps(pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Months before the first and after the last payment of each group."""
    p = window_profile(pays, window_seconds)
    digits = F.bin(F.col("mask"))
    trailing_zeros = F.length(F.regexp_extract(digits, "(0*)$", 1))
    return p.select("window_start", "customer_id",
                    trailing_zeros.cast("int").alias("months_before"),
                    (F.lit(R.MONTHS_IN_YEAR) - F.length(digits)).cast("int").alias("months_after"))


def loan_verdict(pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                 rules: R.LoanRules = R.DEFAULT_LOAN_RULES) -> DataFrame:
    """The personal-loan verdict per window and customer."""
    p = window_profile(pays, window_seconds)
    j = judge_profile(F.col("n"), F.col("mask"), rules)
    return p.select("window_start", "customer_id", j["missed_payments"].alias("missed_payments"),
                    j["longest_missed_run"].alias("longest_missed_run"),
                    j["verdict"].alias("verdict"))


def loan_defaulters(verdicts: DataFrame) -> DataFrame:
    """Verdicts above zero, with the report's loan label."""
    return (verdicts.where(F.col("verdict") > 0)
            .select("window_start", "customer_id", "verdict",
                    R.loan_label(F.col("verdict")).alias("label")))


def inner_month_gaps(pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per payment: months skipped since the customer's previous payment in the window.

    Rows are ordered by due month within a group; the first row of each month
    gets the gap to the previous distinct month (null for the group's first
    month) and every further row of the same month gets -1.  Computed from
    per-month counts with ``lag`` over groups of at most twelve rows, then
    expanded back to one row per payment in blocks of ``_EXPLODE_BLOCK`` rows.
    The blocks are dealt over all tasks first, so even the rows of one month with
    millions of them are neither built as one array nor in one task.
    """
    counts = month_counts(pays, window_seconds)
    w = Window.partitionBy("window_start", "customer_id").orderBy("due_month")
    gaps = counts.select(
        "window_start", "customer_id", "due_month", "rows",
        (F.col("due_month") - F.lag("due_month").over(w) - 1).cast("int").alias("first_gap"))
    block = F.col("block") * _EXPLODE_BLOCK
    return (gaps
            .withColumn("block", F.explode(F.sequence(
                F.lit(0).cast("bigint"), F.floor((F.col("rows") - 1) / _EXPLODE_BLOCK))))
            .repartition("window_start", "customer_id", "due_month", "block")
            .withColumn("i", F.explode(F.sequence(
                block + 1, F.least(block + _EXPLODE_BLOCK, F.col("rows")))))
            .select("window_start", "customer_id", "due_month",
                    F.when(F.col("i") == 1, F.col("first_gap")).otherwise(F.lit(-1))
                    .cast("int").alias("gap")))


def on_time_flags(pays: DataFrame) -> DataFrame:
    """Personal-loan payments with a due date, marked on time when paid on or before it."""
    on_time = F.coalesce(F.col("payment_date") <= F.col("due_date"), F.lit(False))
    return (personal_loans(pays).where(F.col("due_date").isNotNull())
            .select("customer_id", "loan_id", "event_time",
                    F.month("due_date").cast("int").alias("due_month"),
                    on_time.alias("on_time"),
                    F.datediff("payment_date", "due_date").cast("int").alias("days_late")))


def on_time_loan_verdict(pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                         rules: R.LoanRules = R.DEFAULT_LOAN_RULES,
                         distinct_months: bool = False) -> DataFrame:
    """Verdict counting only on-time payments; a group with none scores a run of 12."""
    rows = windowed(on_time_flags(pays), window_seconds)
    on_time_month = F.when(F.col("on_time"), F.col("due_month"))
    p = (rows.groupBy(*_group_keys())
         .agg(F.count(on_time_month).alias("n"),
              F.coalesce(F.bit_or(R.month_bit(on_time_month)), F.lit(0)).alias("mask")))
    return p.select("window_start", "customer_id",
                    *_on_time_judgement(F.col("n"), F.col("mask"), rules, distinct_months))


def _on_time_judgement(n: Column, mask: Column, rules: R.LoanRules,
                       distinct_months: bool) -> list[Column]:
    count = R.months_in_mask(mask) if distinct_months else n
    missed = (F.lit(R.MONTHS_IN_YEAR) - count).cast("int")
    run = R.longest_run_from_mask(mask)
    return [missed.alias("missed_payments"), run.alias("longest_missed_run"),
            R.loan_verdict(missed, run, rules).alias("verdict")]


def documented_loan_verdict(pays: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                            rules: R.LoanRules = R.DOCUMENTED_LOAN_RULES) -> DataFrame:
    """The documented rule: distinct missed months above 3, else a run above 1."""
    p = window_profile(pays, window_seconds)
    j = judge_profile(F.col("n"), F.col("mask"), rules, distinct_months=True)
    return p.select("window_start", "customer_id", j["missed_payments"].alias("missed_payments"),
                    j["longest_missed_run"].alias("longest_missed_run"),
                    j["verdict"].alias("verdict"))


def loan_verdict_per_loan(pays: DataFrame, rules: R.LoanRules = R.DEFAULT_LOAN_RULES) -> DataFrame:
    """Each personal loan judged on its own over the whole table."""
    p = (loan_due_months(pays).groupBy("loan_id")
         .agg(F.first("customer_id").alias("customer_id"),
              F.count(F.lit(1)).alias("row_count"),
              F.bit_or(R.month_bit(F.col("due_month"))).alias("mask")))
    j = judge_profile(F.col("row_count"), F.col("mask"), rules)
    return p.select("loan_id", "customer_id", "row_count",
                    j["missed_payments"].alias("missed_payments"),
                    j["longest_missed_run"].alias("longest_missed_run"),
                    j["verdict"].alias("verdict"))


def loan_default_rate_by_category(pays: DataFrame,
                                  rules: R.LoanRules = R.DEFAULT_LOAN_RULES) -> DataFrame:
    """Share of personal loans in default per normalised borrower category.

    The loan's category is carried through the per-loan aggregate, so the
    verdicts need no join back to the payments.
    """
    p = (loan_due_months_with_category(pays).groupBy("loan_id")
         .agg(F.first("customer_category", ignorenulls=True).alias("category"),
              F.count(F.lit(1)).alias("n"),
              F.bit_or(R.month_bit(F.col("due_month"))).alias("mask")))
    j = judge_profile(F.col("n"), F.col("mask"), rules)
    return (p.select(normalise_category(F.col("category")).alias("category"),
                     (j["verdict"] > 0).alias("defaulted"))
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if("defaulted").alias("defaulted"))
            .withColumn("rate", F.col("defaulted") / F.col("loans")))


def loan_due_months_with_category(pays: DataFrame) -> DataFrame:
    return (personal_loans(pays).where(F.col("due_date").isNotNull())
            .select("loan_id", "customer_category",
                    F.month("due_date").cast("int").alias("due_month")))


def late_payment_summary(pays: DataFrame) -> DataFrame:
    """Per loan, all categories: payments, late ones, undated ones and the worst delay."""
    delay = F.datediff("payment_date", "due_date")
    late = F.col("payment_date") > F.col("due_date")
    undated = F.col("payment_date").isNull() | F.col("due_date").isNull()
    return (pays.groupBy("loan_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
                 F.count_if(undated).alias("undated"),
                 F.max(F.when(late, delay)).cast("int").alias("max_days_late")))


def duplicate_instalments(pays: DataFrame) -> DataFrame:
    """Instalments (loan, due date) recorded more than once.

    Exact copies are first collapsed by grouping on every column (nulls
    compare equal there), partially before the shuffle; the per-instalment
    counts then come from those distinct rows.
    """
    distinct_rows = (pays.where(F.col("due_date").isNotNull())
                     .groupBy(*pays.columns).agg(F.count(F.lit(1)).alias("copies")))
    return (distinct_rows.groupBy("loan_id", "due_date")
            .agg(F.sum("copies").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("payment_date").alias("payment_dates"))
            .where(F.col("row_count") >= 2))

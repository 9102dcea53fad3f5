"""Report operators over detector results: the explicit join form, labels and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import rules as R
from arrears.functions.windows import DEFAULT_WINDOW_SECONDS, tumbling


def combine_defaulters(card_defaulters: DataFrame, loan_defaulters: DataFrame) -> DataFrame:
    """Full outer join of card defaulters (``card_points``) and loan defaulters (``verdict``).

    Each side has at most one row per window and customer, so no row is
    multiplied.  The fused detector computes the same rows with one shuffle;
    this form serves callers that already hold both defaulter tables.
    """
    card = card_defaulters.select("window_start", "window_end", "customer_id", "card_points")
    loan = loan_defaulters.select("window_start", F.col("window_end").alias("loan_end"),
                                  "customer_id", F.col("verdict").alias("loan_verdict"))
    joined = card.join(loan, ["window_start", "customer_id"], "full_outer")
    return joined.select("window_start", F.coalesce("window_end", "loan_end").alias("window_end"),
                         "customer_id", "card_points", "loan_verdict")


def both_flag(combined: DataFrame) -> DataFrame:
    """'Yes' when both sides of a combined row are present, else 'No'."""
    both = F.col("card_points").isNotNull() & F.col("loan_verdict").isNotNull()
    return combined.select("window_start", "customer_id", R.yes_no(both).alias("both_defaulter"))


def label_or_empty(combined: DataFrame) -> DataFrame:
    """Each side's label of a combined row, or '' when that side is absent."""
    points, verdict = F.col("card_points"), F.col("loan_verdict")
    return combined.select(
        "window_start", "customer_id",
        R.label_or_empty(R.card_label(points), points.isNotNull()).alias("card_text"),
        R.label_or_empty(R.loan_label(verdict), verdict.isNotNull()).alias("loan_text"))


def defaulter_report(combined: DataFrame) -> DataFrame:
    """The four report columns of each combined row, keeping ``window_start``."""
    points, verdict = F.col("card_points"), F.col("loan_verdict")
    return combined.select(
        "window_start", F.col("customer_id").alias("Customer_id"),
        R.label_or_empty(R.card_label(points), points.isNotNull())
        .alias("Card_Defaulter_Fraud_points"),
        R.label_or_empty(R.loan_label(verdict), verdict.isNotNull())
        .alias("Personal_Loan_Defaulter_Consecutive_Missing"),
        R.yes_no(points.isNotNull() & verdict.isNotNull()).alias("Both_Defaulters"))


def split_key_values(card_defaulters: DataFrame, loan_defaulters: DataFrame) -> DataFrame:
    """Comma-joined 'customer, label' lines split back into a key and the remaining parts.

    Lines are split at every comma; the key is the text before the first one
    and ``rest`` the other parts in order, white space kept.
    """
    card_lines = card_defaulters.select(
        F.lit("card").alias("side"), "window_start",
        F.concat(F.col("customer_id"), F.lit(", "), F.col("card_points").cast("string"),
                 F.lit("fraud_points")).alias("line"))
    loan_lines = loan_defaulters.select(
        F.lit("loan").alias("side"), "window_start",
        F.concat(F.col("customer_id"), F.lit(", "), F.col("verdict").cast("string"),
                 F.lit(" missed")).alias("line"))
    parts = F.split(F.col("line"), ",", -1)
    return (card_lines.unionByName(loan_lines)
            .select("side", "window_start", F.get(parts, 0).alias("line_key"),
                    F.slice(parts, 2, F.size(parts)).alias("rest")))


def customer_window_load(card_rows: DataFrame, loan_rows: DataFrame,
                         window_seconds: int = DEFAULT_WINDOW_SECONDS,
                         top: int = 20) -> DataFrame:
    """The ``top`` heaviest (window, customer) groups by card plus loan rows.

    Counts aggregate partially before the shuffle; the top-k is taken per
    partition and merged, so no global sort runs.
    """
    rows = (card_rows.select("customer_id", "event_time", F.lit(1).alias("c"), F.lit(0).alias("l"))
            .unionByName(loan_rows.select("customer_id", "event_time", F.lit(0).alias("c"),
                                          F.lit(1).alias("l"))))
    counts = (rows.groupBy(tumbling(F.col("event_time"), window_seconds).alias("w"), "customer_id")
              .agg(F.sum("c").cast("bigint").alias("card_rows"),
                   F.sum("l").cast("bigint").alias("loan_rows"))
              .select(F.col("w.start").alias("window_start"), "customer_id", "card_rows",
                      "loan_rows", (F.col("card_rows") + F.col("loan_rows")).alias("row_count")))
    top_rows = counts.orderBy(F.col("row_count").desc(), F.col("customer_id").asc(),
                              F.col("window_start").asc()).limit(top)
    # ``top`` rows at most: ranking them in one partition is bounded.
    order = Window.orderBy(F.col("row_count").desc(), F.col("customer_id").asc(),
                           F.col("window_start").asc())
    return top_rows.select(F.row_number().over(order).cast("int").alias("rank"),
                           "window_start", "customer_id", "card_rows", "loan_rows", "row_count")


def verdict_histogram(verdicts: DataFrame) -> DataFrame:
    """Groups per verdict value, split by the branch of the rule that flagged them."""
    return (verdicts.groupBy("verdict")
            .agg(F.count(F.lit(1)).alias("groups"),
                 F.count_if(F.col("missed_payments") > 2).alias("by_count"),
                 F.count_if((F.col("missed_payments") <= 2) & (F.col("verdict") > 0))
                 .alias("by_run")))


def approx_distinct_defaulters(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct flagged customers, overall and per kind."""
    cid = F.col("customer_id")
    return typed.agg(
        F.approx_count_distinct(cid, rsd).alias("customers"),
        F.approx_count_distinct(F.when(F.col("card_points") > 0, cid), rsd).alias("card_customers"),
        F.approx_count_distinct(F.when(F.col("loan_verdict") > 0, cid), rsd)
        .alias("loan_customers"),
        F.approx_count_distinct(F.when(F.col("is_both"), cid), rsd).alias("both_customers"))


def merge_windows(current: DataFrame | None, typed: DataFrame) -> DataFrame:
    """Detector rows by customer and window, with those of ``typed`` in place of older ones."""
    if current is None:
        return typed
    return (current.select(*typed.columns)
            .join(typed.select("customer_id", "window_start"), ["customer_id", "window_start"], "left_anti")
            .select(*typed.columns).unionByName(typed))


def window_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Windows and customers whose detector row was added, retracted or replaced, with old and new values."""
    measures = ["card_points", "missed_payments", "longest_missed_run", "loan_verdict"]
    keys = ["window_start", "customer_id"]
    sides = [rows.select(*keys, F.struct(*measures).alias(side)) for side, rows in (("old", old), ("new", new))]
    change = (F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "retract")
              .when(~F.col("old").eqNullSafe(F.col("new")), "replace"))
    return (sides[0].join(sides[1], keys, "full_outer").withColumn("change", change).where(F.col("change").isNotNull())
            .select(*keys, "change", *[F.col(f"{side}.{m}").alias(f"{side}_{m}") for m in measures for side in ("old", "new")]))


def status_history(windows: DataFrame) -> DataFrame:
    """Each customer's flagged windows in time order, from one detector row for each.

    ``flag_no`` counts from 1; ``gap_seconds`` is the time since the end of the
    customer's flagged window before, null for the first.  A customer has at
    most one row per window, so the rows that are ordered together grow with
    time only, not with the customer's messages.
    """
    in_time = Window.partitionBy("customer_id").orderBy("window_start")
    gap = F.unix_seconds("window_start") - F.unix_seconds(F.lag("window_end").over(in_time))
    return windows.select("customer_id", F.row_number().over(in_time).cast("bigint").alias("flag_no"),
                          "window_start", gap.alias("gap_seconds"), "card_points", "loan_verdict", "is_both")


def defaulter_status(windows: DataFrame) -> DataFrame:
    """One status row per customer from detector rows, one for each customer and window."""
    last = F.max_by(F.struct("card_points", "loan_verdict"), "window_start")
    return (windows.groupBy("customer_id")
            .agg(F.min("window_start").alias("first_window"),
                 F.max("window_start").alias("last_window"),
                 F.count(F.lit(1)).alias("windows"),
                 F.count_if(F.col("card_points") > 0).alias("card_windows"),
                 F.count_if(F.col("loan_verdict") > 0).alias("loan_windows"),
                 F.count_if(F.col("is_both")).alias("both_windows"),
                 last.alias("last"))
            .select("customer_id", "first_window", "last_window", "windows", "card_windows",
                    "loan_windows", "both_windows",
                    F.col("last.card_points").alias("last_card_points"),
                    F.col("last.loan_verdict").alias("last_loan_verdict")))

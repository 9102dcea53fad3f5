"""The defaulter detector: card points and loan verdicts per customer and window.

Both sides are reduced to *contributions* with one schema,
``customer_id, event_time, points, due_month, personal``: a card statement
contributes its points, a personal-loan payment its due month.  The union is
aggregated once per (window, customer): a points sum, a row count and a 12-bit
month mask.  That is one shuffle with partial aggregation on both sides, and
three numbers of state per group on a stream, however many rows arrive; a join
of two separate aggregates would need three shuffles and two state stores.

Invalid rows stay in the union with null contributions rather than being
filtered out, so on a stream they still move the watermark.

Inputs that may hold redelivered copies of messages go through
``detect_defaulters_per_message``, which first keeps one contribution per
message id (combining copies before its shuffle) and then judges each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from arrears.functions import rules as R
from arrears.functions.text import is_personal_category
from arrears.functions.windows import DEFAULT_WINDOW_SECONDS, tumbling, window_bounds
from arrears.operators.cards import points_column
from arrears.operators.loans import judge_profile

TYPED_COLUMNS = ["window_start", "window_end", "customer_id", "card_points",
                 "missed_payments", "longest_missed_run", "loan_verdict", "is_both"]


def _null_int() -> Column:
    return F.lit(None).cast("int")


def card_contributions(stmts: DataFrame, rules: R.CardRules = R.DEFAULT_CARD_RULES,
                       valid: Column | None = None, keep: list[str] = ()) -> DataFrame:
    """Card statements as contributions; a statement without all three amounts scores null.

    ``valid`` marks usable records of a decoded feed; ``keep`` carries extra
    columns such as ``msg_id`` along.
    """
    points = points_column(rules)
    invalid = points.isNull()
    if valid is not None:
        points = F.when(valid, points)
        invalid = ~valid
    return stmts.select(*keep, "customer_id", "event_time", points.alias("points"),
                        _null_int().alias("due_month"), F.lit(False).alias("personal"),
                        F.lit(None).cast("boolean").alias("on_time"),
                        invalid.alias("invalid"), F.lit("card").alias("side"))


def loan_contributions(pays: DataFrame, personal: Column | None = None,
                       valid: Column | None = None, keep: list[str] = (),
                       paid_on: Column | None = None) -> DataFrame:
    """Loan payments as contributions: a valid personal-loan row gives its due month.

    ``personal`` defaults to the stripped-category test on ``loan_category``;
    a personal row without a due date is invalid and contributes nothing.
    ``paid_on`` is the payment date (default the ``payment_date`` column); it
    only decides whether a payment was on time, for the documented rule.
    """
    paid_on = F.col("payment_date") if paid_on is None else paid_on
    personal = is_personal_category(F.col("loan_category")) if personal is None else personal
    personal = F.coalesce(personal, F.lit(False))
    ok = personal & F.col("due_date").isNotNull()
    invalid = personal & F.col("due_date").isNull()
    if valid is not None:
        ok = ok & valid
        invalid = ~valid
    return pays.select(*keep, "customer_id", "event_time", _null_int().alias("points"),
                       F.when(ok, F.month("due_date")).cast("int").alias("due_month"),
                       ok.alias("personal"),
                       F.when(ok, F.coalesce(paid_on <= F.col("due_date"),
                                             F.lit(False))).alias("on_time"),
                       invalid.alias("invalid"),
                       F.lit("loan").alias("side"))


def invalid_row_metrics() -> list[Column]:
    """Metrics for ``DataFrame.observe``: invalid card and loan rows left out."""
    return [F.count_if((F.col("side") == "card") & F.col("invalid")).alias("invalid_card_rows"),
            F.count_if((F.col("side") == "loan") & F.col("invalid")).alias("invalid_loan_rows")]


def invalid_rows(card_rows: DataFrame, loan_rows: DataFrame) -> DataFrame:
    """Rows the detector leaves out, per side: ``side, rows``, only sides that have any."""
    rows = card_rows.select("side", "invalid").unionByName(loan_rows.select("side", "invalid"))
    return (rows.where(F.col("invalid")).groupBy("side")
            .agg(F.count(F.lit(1)).alias("rows")))


def _profile_aggregates(documented: bool) -> list[Column]:
    month = F.col("due_month")
    if documented:
        month = F.when(F.col("on_time"), month)
    return [F.sum("points").alias("card_points"),
            F.count_if(F.col("personal")).alias("n"),
            F.coalesce(F.bit_or(R.month_bit(month)), F.lit(0)).alias("mask")]


def _judgement(documented: bool, loan_rules: R.LoanRules | None) -> dict[str, Column]:
    if documented:
        rules = loan_rules or R.DOCUMENTED_LOAN_RULES
        has_rows = F.col("n") > 0
        missed = F.when(has_rows, (F.lit(R.MONTHS_IN_YEAR)
                                   - R.months_in_mask(F.col("mask"))).cast("int"))
        run = F.when(has_rows, R.longest_run_from_mask(F.col("mask")))
        verdict = F.coalesce(R.loan_verdict(missed, run, rules), F.lit(0)).cast("int")
        return {"missed_payments": missed, "longest_missed_run": run, "verdict": verdict}
    return judge_profile(F.col("n"), F.col("mask"), loan_rules or R.DEFAULT_LOAN_RULES)


def _finish(grouped: DataFrame, keys: list[Column], documented: bool,
            loan_rules: R.LoanRules | None) -> DataFrame:
    j = _judgement(documented, loan_rules)
    card_points = F.col("card_points")
    verdict = j["verdict"]
    return (grouped.select(*keys, card_points.alias("card_points"),
                           j["missed_payments"].alias("missed_payments"),
                           j["longest_missed_run"].alias("longest_missed_run"),
                           verdict.alias("loan_verdict"))
            .where((F.col("card_points") > 0) | (F.col("loan_verdict") > 0))
            .withColumn("is_both", F.coalesce(F.col("card_points") > 0, F.lit(False))
                        & (F.col("loan_verdict") > 0)))


def _window_keys(timed: bool) -> list[Column]:
    time = [F.window_time("window").alias("event_time")] if timed else []
    return [*window_bounds(), F.col("customer_id"), *time]


def detect_defaulters(card_rows: DataFrame | None, loan_rows: DataFrame | None,
                      window_seconds: int = DEFAULT_WINDOW_SECONDS, *,
                      documented: bool = False, loan_rules: R.LoanRules | None = None,
                      observation: Observation | None = None, timed: bool = False) -> DataFrame:
    """Typed defaulter rows per window and customer from two contribution frames.

    ``card_points`` is null when the customer has no scorable statement in the
    window; ``missed_payments`` and ``longest_missed_run`` are null without a
    personal-loan row.  Only rows with points > 0 or a verdict > 0 remain.
    With ``documented``, only on-time payments count and months are distinct.
    Either side may be None to judge one kind of account alone.  With ``timed``,
    rows carry the time of their window as ``event_time`` for further windowed steps.
    """
    rows = (card_rows if loan_rows is None else loan_rows if card_rows is None
            else card_rows.unionByName(loan_rows))
    if observation is not None:
        rows = rows.observe(observation, *invalid_row_metrics())
    grouped = (rows.groupBy(tumbling(F.col("event_time"), window_seconds).alias("window"),
                            "customer_id")
               .agg(*_profile_aggregates(documented)))
    return _finish(grouped, _window_keys(timed), documented, loan_rules)


def detect_defaulters_per_message(card_rows: DataFrame, loan_rows: DataFrame,
                                  window_seconds: int = DEFAULT_WINDOW_SECONDS, *,
                                  documented: bool = False, timed: bool = False) -> DataFrame:
    """``detect_defaulters`` over contributions that may hold redelivered copies.

    Both inputs carry ``msg_id``; copies of a message are identical.  A first
    aggregation keeps one contribution per (window, customer, side, message),
    partially before its shuffle, so however many copies one message has they
    collapse where they are read; a second aggregation judges each (window,
    customer).  On a stream both are windowed aggregations: the first holds a
    message until its window closes, which also drops late copies, and the
    second takes the first one's window as its event time.
    """
    rows = card_rows.unionByName(loan_rows)
    month = F.when(F.col("on_time"), F.col("due_month")) if documented else F.col("due_month")
    per_message = (rows.groupBy(tumbling(F.col("event_time"), window_seconds).alias("window"),
                                "customer_id", "side", "msg_id")
                   .agg(F.max("points").alias("points"),
                        F.max(month).alias("due_month"),
                        F.max(F.col("personal").cast("int")).alias("personal")))
    grouped = (per_message
               .groupBy(tumbling(F.window_time("window"), window_seconds).alias("window"),
                        "customer_id")
               .agg(F.sum("points").alias("card_points"),
                    F.sum("personal").alias("n"),
                    F.coalesce(F.bit_or(R.month_bit(F.col("due_month"))), F.lit(0)).alias("mask")))
    return _finish(grouped, _window_keys(timed), documented, None)


def detect_defaulters_all_time(card_rows: DataFrame, loan_rows: DataFrame, *,
                               documented: bool = False,
                               loan_rules: R.LoanRules | None = None) -> DataFrame:
    """As ``detect_defaulters`` with one group per customer over all rows, no windows."""
    grouped = (card_rows.unionByName(loan_rows).groupBy("customer_id")
               .agg(*_profile_aggregates(documented)))
    return _finish(grouped, [F.col("customer_id")], documented, loan_rules)


def customer_profiles(card_rows: DataFrame, loan_rows: DataFrame) -> DataFrame:
    """What a verdict needs of each customer's rows: ``customer_id, card_points, n, mask``.

    Profiles of different rows add up, so they can be kept instead of the rows.
    """
    return card_rows.unionByName(loan_rows).groupBy("customer_id").agg(*_profile_aggregates(False))


def judge_customers(profiles: DataFrame, loan_rules: R.LoanRules | None = None) -> DataFrame:
    """As ``detect_defaulters_all_time``, from any number of profiles for each customer."""
    added = profiles.groupBy("customer_id").agg(F.sum("card_points").alias("card_points"), F.sum("n").alias("n"),
                                                F.bit_or("mask").alias("mask"))
    return _finish(added, [F.col("customer_id")], False, loan_rules)


def report_columns(typed: DataFrame, keep_window: bool = False) -> DataFrame:
    """The four report strings of typed defaulter rows; never null.

    ``Card_Defaulter_Fraud_points`` is ' 4fraud_points' or '', the loan column
    ' 3 missed' or '', and ``Both_Defaulters`` 'Yes' or 'No'.
    """
    points, verdict = F.col("card_points"), F.col("loan_verdict")
    card_on = F.coalesce(points > 0, F.lit(False))
    loan_on = F.coalesce(verdict > 0, F.lit(False))
    cols = [F.col("customer_id").alias("Customer_id"),
            R.label_or_empty(R.card_label(points), card_on).alias("Card_Defaulter_Fraud_points"),
            R.label_or_empty(R.loan_label(verdict), loan_on)
            .alias("Personal_Loan_Defaulter_Consecutive_Missing"),
            R.yes_no(card_on & loan_on).alias("Both_Defaulters")]
    if keep_window:
        cols = [F.col("window_start"), *cols]
    return typed.select(*cols)


def report_window_counts(typed: DataFrame) -> DataFrame:
    """Per window: card-only, loan-only and both-kinds defaulters."""
    card_on = F.coalesce(F.col("card_points") > 0, F.lit(False))
    loan_on = F.col("loan_verdict") > 0
    return (typed.groupBy("window_start")
            .agg(F.count_if(card_on & ~loan_on).alias("card_only"),
                 F.count_if(loan_on & ~card_on).alias("loan_only"),
                 F.count_if(F.col("is_both")).alias("both_kinds")))

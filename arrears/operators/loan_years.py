"""Loans over a whole year: roll rates, the detector's alarms against the facts, and a forecast."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import rules as R
from arrears.functions.windows import DEFAULT_WINDOW_SECONDS
from arrears.operators.accounts import DEFAULT_YEAR, missing_instalments
from arrears.operators.loans import loan_verdict, personal_loans

# Months a forecast looks back and ahead.
SEEN, AHEAD = 6, 3


def loan_roll_rates(loans: DataFrame, pays: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """How loans move between numbers of unpaid instalments from one month end to the next.

    An instalment is settled in the month of its earliest payment.  A loan's
    twelve months of settlement give its unpaid instalments at every month end,
    so payments are shuffled once, and partly combined before that.
    """
    paid_on = F.coalesce("payment_date", "due_date")
    settled_in = (F.year(paid_on) - year) * 12 + F.month(paid_on)
    months = range(1, R.MONTHS_IN_YEAR + 1)
    settled = (pays.where(F.year("due_date") == year)
               .select("loan_id", F.month("due_date").alias("due"), settled_in.alias("settled_in"))
               .groupBy("loan_id").agg(*[F.min(F.when(F.col("due") == m, F.col("settled_in"))).alias(f"month_{m}") for m in months]))
    never = F.lit(1_000_000)
    by_month = F.array(*[F.coalesce(f"month_{m}", never) for m in months])
    unpaid = F.transform(F.sequence(F.lit(1), F.lit(R.MONTHS_IN_YEAR)),
                         lambda m: F.size(F.filter(F.slice("settled", 1, m), lambda s: s > m)))
    steps = (loans.select("loan_id").join(settled, "loan_id", "left")
             .select(by_month.alias("settled")).select(unpaid.alias("unpaid"))
             .select("unpaid", F.explode(F.sequence(F.lit(2), F.lit(R.MONTHS_IN_YEAR))).alias("month_no"))
             .select("month_no", F.get("unpaid", F.col("month_no") - 2).alias("unpaid_before"),
                     F.get("unpaid", F.col("month_no") - 1).alias("unpaid_after")))
    counts = steps.groupBy(*steps.columns).agg(F.count(F.lit(1)).alias("loans"))
    same_start = Window.partitionBy("month_no", "unpaid_before")
    return counts.withColumn("share", F.col("loans") / F.sum("loans").over(same_start))


def loan_alarm_audit(pays: DataFrame, year: int = DEFAULT_YEAR, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Each customer's alarms by window next to what their loans' whole year shows.

    A loan is in default with three unpaid months, or two in a row.
    """
    rows = personal_loans(pays).where(F.col("due_date").isNotNull())
    zero = F.lit(0)
    windows = loan_verdict(rows, window_seconds).select(
        "customer_id", F.lit(1).alias("windows"), (F.col("verdict") > 0).cast("int").alias("alarms"),
        zero.alias("loans"), zero.alias("defaulted_loans"))
    paid = F.bit_or(F.when(F.year("due_date") == year, R.month_bit(F.month("due_date"))))
    unpaid = R.MONTHS_IN_YEAR - R.months_in_mask(F.col("paid"))
    loans = (rows.groupBy("customer_id", "loan_id").agg(F.coalesce(paid, zero).alias("paid"))
             .select("customer_id", zero.alias("windows"), zero.alias("alarms"), F.lit(1).alias("loans"),
                     ((unpaid >= 3) | (R.longest_run_from_mask(F.col("paid")) >= 2)).cast("int").alias("defaulted_loans")))
    counts = (windows.unionByName(loans).groupBy("customer_id")
              .agg(*[F.sum(c).alias(c) for c in ("windows", "alarms", "loans", "defaulted_loans")]))
    alarmed, defaulted = F.col("alarms") > 0, F.col("defaulted_loans") > 0
    return counts.withColumn("outcome", F.when(alarmed & defaulted, "confirmed").when(alarmed, "false_alarm")
                             .when(defaulted, "hidden").otherwise("clear"))


def missed_months(loans: DataFrame, pays: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``loan_id, customer_id, missed`` of every loan; bit 0 of ``missed`` is January."""
    missed = (missing_instalments(loans, pays, year).groupBy("loan_id")
              .agg(F.bit_or(R.month_bit(F.col("month_no"))).alias("missed")))
    return (loans.select("loan_id", "customer_id").join(missed, "loan_id", "left")
            .withColumn("missed", F.coalesce("missed", F.lit(0))))


def _bits(mask: str, first: int, count: int) -> Column:
    """``count`` months of a mask from ``first`` (January is 1) on, as a mask of their own."""
    return F.shiftright(mask, first - 1).bitwiseAND(2 ** count - 1)


def _features(seen: str) -> Column:
    return array_to_vector(F.array(*[_bits(seen, k + 1, 1).cast("double") for k in range(SEEN)]))


def fit_missed_payments(missed: DataFrame, first_month: int = 1) -> LogisticRegressionModel:
    """A model of whether a loan misses any of three months, from which of the six before it missed.

    Loans with the same history are one weighted row, so the model is fitted to at
    most 128 rows, however many loans there are.
    """
    histories = missed.select(_bits("missed", first_month, SEEN).alias("seen"),
                              (_bits("missed", first_month + SEEN, AHEAD) > 0).cast("double").alias("label"))
    weighted = histories.groupBy("seen", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # Half of regParam times the squared weights is added to the mean loss.
    fit = LogisticRegression(weightCol="weight", regParam=0.01, standardization=False, maxIter=1000, tol=1e-12)
    return fit.fit(weighted.select("label", "weight", _features("seen").alias("features")).coalesce(1))


def forecast_missed_payments(missed: DataFrame, model: LogisticRegressionModel, first_month: int = 4) -> DataFrame:
    """Each loan's ``probability`` to miss any of the three months after six from ``first_month`` on, and whether it did.

    ``missed_later`` says what happened, as far as ``missed`` has those months.
    """
    rows = missed.select("loan_id", "customer_id", _bits("missed", first_month, SEEN).alias("seen"),
                         (_bits("missed", first_month + SEEN, AHEAD) > 0).alias("missed_later"))
    histories = missed.sparkSession.range(2 ** SEEN).select(F.col("id").cast("int").alias("seen"))
    scores = (model.transform(histories.withColumn("features", _features("seen")))
              .select("seen", vector_to_array("probability")[1].alias("probability")))
    return (rows.join(F.broadcast(scores), "seen")  # 64 histories
            .select("loan_id", "customer_id", "probability", "missed_later"))


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """One row on how a forecast matches what happened.

    ``brier_score`` is the mean squared error of the probabilities, and
    ``brier_of_mean`` that of giving every loan the average rate, for comparison.
    """
    later = F.col("missed_later").cast("double")
    rate = F.avg(later)
    return forecast.agg(F.count(F.lit(1)).alias("loans"), F.avg("probability").alias("expected_rate"), rate.alias("actual_rate"),
                        F.avg(F.pow(F.col("probability") - later, 2)).alias("brier_score"), (rate * (1 - rate)).alias("brier_of_mean"))

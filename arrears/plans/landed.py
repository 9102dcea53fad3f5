"""Jobs over the landed tables ``card_stmts``, ``loan_pays`` and the account books.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.  Windows
are 60 seconds of ``event_time`` unless ``window_seconds`` says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arrears.functions.windows import DEFAULT_WINDOW_SECONDS
from arrears.operators import accounts as A
from arrears.operators import cards as C
from arrears.operators import detector as D
from arrears.operators import loans as L
from arrears.operators import messages as M
from arrears.operators import report as RP
from arrears.session import fresh_table_name
from arrears.sources import sinks
from arrears.sources import tables as T

# -- card rules -------------------------------------------------------------


def rule_short_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rule_short_payment(T.card_stmts(spark, data_dir))


def rule_maxed_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rule_maxed_unpaid(T.card_stmts(spark, data_dir))


def rule_maxed_short(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rule_maxed_short(T.card_stmts(spark, data_dir))


def card_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.card_points(T.card_stmts(spark, data_dir))


def sum_card_points(spark: SparkSession, data_dir: str,
                    window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return C.sum_card_points(T.card_stmts(spark, data_dir), window_seconds)


def card_defaulters(spark: SparkSession, data_dir: str,
                    window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return C.card_defaulters(sum_card_points(spark, data_dir, window_seconds))


def card_label(spark: SparkSession, data_dir: str,
               window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return C.card_labels(card_defaulters(spark, data_dir, window_seconds))


def card_score_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.card_score_mix(T.card_stmts(spark, data_dir))


def card_scores_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.card_scores_by_type(T.card_stmts(spark, data_dir))


def latest_statements(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the current statement per account and month into ``table`` and return it.

    The table is partitioned by statement month, so a merge rewrites only the
    months its input touches.
    """
    table = table or fresh_table_name("latest_statements")
    updates = C.latest_statements(T.card_stmts(spark, data_dir))
    merged = sinks.merge_partitions(spark, table, updates, C.merge_latest, "stmt_month")
    return merged.select(*updates.columns)


def card_exposure_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.card_exposure_by_customer(C.latest_statements(T.card_stmts(spark, data_dir)))


def approx_utilisation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.utilisation_quantiles(T.card_stmts(spark, data_dir))


# -- loan rules -------------------------------------------------------------


def due_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.due_month_of(T.loan_pays(spark, data_dir))


def filter_personal_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.personal_loans(T.loan_pays(spark, data_dir))


def loan_due_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.loan_due_months(T.loan_pays(spark, data_dir))


def collect_due_months(spark: SparkSession, data_dir: str,
                       window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return L.collect_due_months(T.loan_pays(spark, data_dir), window_seconds)


def sort_months(spark: SparkSession, data_dir: str,
                window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return L.sort_months(T.loan_pays(spark, data_dir), window_seconds)


def missed_payments(spark: SparkSession, data_dir: str,
                    window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return L.missed_payments(T.loan_pays(spark, data_dir), window_seconds)


def longest_missed_run(spark: SparkSession, data_dir: str,
                       window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return L.longest_missed_run(T.loan_pays(spark, data_dir), window_seconds)


def inner_month_gaps(spark: SparkSession, data_dir: str,
                     window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return L.inner_month_gaps(T.loan_pays(spark, data_dir), window_seconds)


def edge_month_gaps(spark: SparkSession, data_dir: str,
                    window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return L.edge_month_gaps(T.loan_pays(spark, data_dir), window_seconds)


def loan_verdict(spark: SparkSession, data_dir: str,
                 window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return L.loan_verdict(T.loan_pays(spark, data_dir), window_seconds)


def loan_defaulters(spark: SparkSession, data_dir: str,
                    window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return L.loan_defaulters(loan_verdict(spark, data_dir, window_seconds))


def on_time_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.on_time_flags(T.loan_pays(spark, data_dir))


def on_time_loan_verdict(spark: SparkSession, data_dir: str,
                         window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return L.on_time_loan_verdict(T.loan_pays(spark, data_dir), window_seconds)


def documented_loan_verdict(spark: SparkSession, data_dir: str,
                            window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return L.documented_loan_verdict(T.loan_pays(spark, data_dir), window_seconds)


def loan_verdict_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.loan_verdict_per_loan(T.loan_pays(spark, data_dir))


def loan_default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.loan_default_rate_by_category(T.loan_pays(spark, data_dir))


def late_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.late_payment_summary(T.loan_pays(spark, data_dir))


def duplicate_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.duplicate_instalments(T.loan_pays(spark, data_dir))


def verdict_histogram(spark: SparkSession, data_dir: str,
                      window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return RP.verdict_histogram(loan_verdict(spark, data_dir, window_seconds))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = (T.loan_accounts(spark, data_dir).select(F.col("loan_category").alias("raw"))
           .unionByName(T.loan_pays(spark, data_dir).select(F.col("loan_category").alias("raw"))))
    return M.category_texts(raw)


# -- the detector over landed tables -----------------------------------------


def _landed_contributions(spark: SparkSession, data_dir: str):
    return (D.card_contributions(T.card_stmts(spark, data_dir)),
            D.loan_contributions(T.loan_pays(spark, data_dir)))


def detect_defaulters_landed(spark: SparkSession, data_dir: str,
                             window_seconds: int = DEFAULT_WINDOW_SECONDS,
                             observation: Observation | None = None) -> DataFrame:
    """Typed defaulter rows per window and customer.

    Pass an ``Observation`` to receive ``invalid_card_rows`` and
    ``invalid_loan_rows``, the rows left out, once the result is computed.
    """
    card, loan = _landed_contributions(spark, data_dir)
    return D.detect_defaulters(card, loan, window_seconds, observation=observation)


def invalid_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the landed detector leaves out, per table and reason.

    ``card_stmts`` rows without a limit, spend or cleared amount cannot be
    scored; personal-loan rows of ``loan_pays`` without a due date cannot be
    placed in a month.
    """
    card, loan = _landed_contributions(spark, data_dir)
    reasons = {"card": ("card_stmts", "missing_amount"), "loan": ("loan_pays", "missing_due_date")}
    table = F.when(F.col("side") == "card", reasons["card"][0]).otherwise(reasons["loan"][0])
    reason = F.when(F.col("side") == "card", reasons["card"][1]).otherwise(reasons["loan"][1])
    return D.invalid_rows(card, loan).select(table.alias("table"), reason.alias("reason"), "rows")


def documented_defaulters(spark: SparkSession, data_dir: str,
                          window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    card, loan = _landed_contributions(spark, data_dir)
    return D.detect_defaulters(card, loan, window_seconds, documented=True)


def defaulters_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    card, loan = _landed_contributions(spark, data_dir)
    return D.detect_defaulters_all_time(card, loan)


def defaulter_report_landed(spark: SparkSession, data_dir: str, table: str | None = None,
                            window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Append the four-column report to ``table`` (created if missing) and return the table."""
    table = table or fresh_table_name("defaulter_report")
    report = D.report_columns(detect_defaulters_landed(spark, data_dir, window_seconds))
    return sinks.append_report_table(report, table)


def append_report_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One append run of the landed report into ``table``; the table's contents after it."""
    return defaulter_report_landed(spark, data_dir, table)


def report_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.report_window_counts(detect_defaulters_landed(spark, data_dir))


def approx_distinct_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.approx_distinct_defaulters(detect_defaulters_landed(spark, data_dir))


def defaulter_status_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the landed detector's windows into ``table`` and return the status of every customer."""
    table = table or fresh_table_name("defaulter_windows")
    return merge_status(spark, table, detect_defaulters_landed(spark, data_dir))


def merge_status(spark: SparkSession, table: str, typed: DataFrame) -> DataFrame:
    """Merge detector rows into a table of windows and return one status row per customer.

    The table is partitioned by date and a merge rewrites only the dates that
    ``typed`` touches.  Merging in any order, or twice, gives the same status.
    """
    return RP.defaulter_status(_merged_windows(spark, table, typed))


def _merged_windows(spark: SparkSession, table: str, typed: DataFrame) -> DataFrame:
    dated = typed.withColumn("window_date", F.to_date("window_start"))
    return sinks.merge_partitions(spark, table, dated, RP.merge_windows, "window_date")


def customer_status_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the landed detector's windows into ``table`` and return every customer's flags in time order."""
    table = table or fresh_table_name("defaulter_windows")
    return merge_history(spark, table, detect_defaulters_landed(spark, data_dir))


def merge_history(spark: SparkSession, table: str, typed: DataFrame) -> DataFrame:
    """As ``merge_status``, over the same table, with one row per customer and flagged window."""
    return RP.status_history(_merged_windows(spark, table, typed))


def customer_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.customer_window_load(T.card_stmts(spark, data_dir), T.loan_pays(spark, data_dir))


# -- the explicit join form of the report ------------------------------------


def combine_defaulters(spark: SparkSession, data_dir: str,
                       window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return RP.combine_defaulters(card_defaulters(spark, data_dir, window_seconds),
                                 _loan_defaulter_rows(spark, data_dir, window_seconds))


def _loan_defaulter_rows(spark: SparkSession, data_dir: str, window_seconds: int) -> DataFrame:
    pays = T.loan_pays(spark, data_dir)
    p = L.window_profile(pays, window_seconds)
    j = L.judge_profile(F.col("n"), F.col("mask"))
    return (p.select("window_start", "window_end", "customer_id", j["verdict"].alias("verdict"))
            .where(F.col("verdict") > 0))


def both_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.both_flag(combine_defaulters(spark, data_dir))


def label_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.label_or_empty(combine_defaulters(spark, data_dir))


def defaulter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.defaulter_report(combine_defaulters(spark, data_dir))


def split_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.split_key_values(card_defaulters(spark, data_dir),
                               _loan_defaulter_rows(spark, data_dir, DEFAULT_WINDOW_SECONDS))


# -- account books -----------------------------------------------------------


def expand_card_schedule(spark: SparkSession, data_dir: str, year: int = A.DEFAULT_YEAR) -> DataFrame:
    return A.expand_card_schedule(T.card_accounts(spark, data_dir), year)


def expand_loan_schedule(spark: SparkSession, data_dir: str, year: int = A.DEFAULT_YEAR) -> DataFrame:
    return A.expand_loan_schedule(T.loan_accounts(spark, data_dir), year)


def missing_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.missing_instalments(T.loan_accounts(spark, data_dir), T.loan_pays(spark, data_dir))


def missing_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.missing_statements(T.card_accounts(spark, data_dir), T.card_stmts(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = (T.card_accounts(spark, data_dir).select("customer_id")
           .unionByName(T.loan_accounts(spark, data_dir).select("customer_id")))
    return A.assign_ids(ids)


def sample_customers(spark: SparkSession, data_dir: str, n: int = 324, seed: int = 0) -> DataFrame:
    return A.sample_customers(T.card_accounts(spark, data_dir).select("customer_id"), n, seed)

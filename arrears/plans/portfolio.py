"""Jobs on debts, loan years and thresholds over the landed tables and the account books.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arrears.functions.windows import DEFAULT_WINDOW_SECONDS
from arrears.operators import debts, episodes, loan_years, overlap, thresholds
from arrears.operators.accounts import DEFAULT_YEAR
from arrears.operators.cards import latest_statements
from arrears.plans.landed import detect_defaulters_landed
from arrears.session import fresh_dir
from arrears.sources import tables as T
from arrears.sources.sinks import written


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_statements(T.card_stmts(spark, data_dir))


def card_debt_ageing(spark: SparkSession, data_dir: str, as_of: str = "2019-12") -> DataFrame:
    return debts.card_debt_ageing(_latest(spark, data_dir), T.card_accounts(spark, data_dir), as_of)


def card_state_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return debts.card_state_at_payment(_latest(spark, data_dir), T.card_accounts(spark, data_dir), T.loan_pays(spark, data_dir))


def worsening_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return debts.worsening_customers(T.card_stmts(spark, data_dir), T.loan_accounts(spark, data_dir), T.loan_pays(spark, data_dir))


def collections_worklist(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    return debts.collections_worklist(_latest(spark, data_dir), T.card_accounts(spark, data_dir), T.loan_accounts(spark, data_dir),
                                      T.loan_pays(spark, data_dir), observation=observation)


def loan_roll_rates(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return loan_years.loan_roll_rates(T.loan_accounts(spark, data_dir), T.loan_pays(spark, data_dir), year)


def loan_alarm_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_years.loan_alarm_audit(T.loan_pays(spark, data_dir))


def missed_payment_forecast(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on January to September, forecast October to December, and keep the model in ``model_dir``.

    ``loan_years.forecast_quality`` tells how well the result matches what happened.
    """
    missed = loan_years.missed_months(T.loan_accounts(spark, data_dir), T.loan_pays(spark, data_dir))
    model = loan_years.fit_missed_payments(missed)
    model.save(model_dir or fresh_dir(spark, "models"))
    return loan_years.forecast_missed_payments(missed, model)


def threshold_impact(spark: SparkSession, data_dir: str, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return thresholds.threshold_impact(T.card_stmts(spark, data_dir), T.loan_pays(spark, data_dir), window_seconds)


def returning_defaulters(spark: SparkSession, data_dir: str, sketch_dir: str | None = None, period_seconds: int = 3600) -> DataFrame:
    """Customers flagged in each hour and in the flagged hour before it, from sketches that are kept in ``sketch_dir``.

    ``overlap.customers_in_both`` compares any other periods by the same sketches.
    """
    sketches = written(overlap.period_sketches(detect_defaulters_landed(spark, data_dir), period_seconds),
                       sketch_dir or fresh_dir(spark, "sketches"))
    return overlap.returning_customers(sketches)


def default_episodes(spark: SparkSession, data_dir: str, pause_seconds: int = episodes.PAUSE_SECONDS,
                     window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Flagged windows of the landed tables, merged per customer where they lie close together."""
    typed = detect_defaulters_landed(spark, data_dir, window_seconds)
    return episodes.default_episodes(typed.withColumn("event_time", F.col("window_start")), pause_seconds, window_seconds)

"""Turn typed statements and payments into wire messages in field order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.encode import json_dmy_date, json_integer, json_object, json_string

# Wire keys of a card statement message, in field order.
CARD_KEYS = ["Customer_id", "Relationship_no", "Card_type", "Max_credit_limit", "Total_Spent",
             "Cash_withdrawn", "Cleared_amount", "Last_date"]

# Wire keys of a loan payment message, in field order; the third is spelled 'Load_id'.
LOAN_KEYS = ["Customer_id", "Customer_category", "Load_id", "Loan_category", "Due_date",
             "Due_amount", "Payment_date"]


def card_messages(stmts: DataFrame) -> DataFrame:
    """One ``value, event_time`` message per statement, repeats kept."""
    c = F.col
    values = [json_string(c("customer_id")), json_string(c("relationship_no")),
              json_string(c("card_type")), json_integer(c("max_credit_limit")),
              json_integer(c("total_spent")), json_integer(c("cash_withdrawn")),
              json_integer(c("cleared_amount")), json_dmy_date(c("last_date"))]
    return stmts.select(json_object(list(zip(CARD_KEYS, values))).alias("value"), "event_time")


def loan_messages(pays: DataFrame) -> DataFrame:
    """One ``value, event_time`` message per payment, repeats kept."""
    c = F.col
    values = [json_string(c("customer_id")), json_string(c("customer_category")),
              json_string(c("loan_id")), json_string(c("loan_category")),
              json_dmy_date(c("due_date")), json_integer(c("due_amount")),
              json_dmy_date(c("payment_date"))]
    return pays.select(json_object(list(zip(LOAN_KEYS, values))).alias("value"), "event_time")


def publish_messages(messages: DataFrame, folder: str) -> None:
    """Append messages to the feed folder a stream reads (published layout)."""
    messages.select("value", "event_time").write.mode("append").parquet(folder)

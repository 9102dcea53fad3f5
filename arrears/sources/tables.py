"""Declared schemas and readers of the landed tables and raw message feeds.

Schemas are declared, never inferred, so a job's plan does not depend on which
files happen to be present.  Readers take the folder holding one parquet file
or folder per table, named after the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CARD_ACCOUNTS = T.StructType([
    T.StructField("relationship_no", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("max_credit_limit", T.LongType()),
    T.StructField("opened_on", T.DateType()),
])

LOAN_ACCOUNTS = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_category", T.StringType()),
    T.StructField("loan_category", T.StringType()),
    T.StructField("due_amount", T.LongType()),
    T.StructField("due_day", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
])

CARD_STMTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("relationship_no", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("max_credit_limit", T.LongType()),
    T.StructField("total_spent", T.LongType()),
    T.StructField("cash_withdrawn", T.LongType()),
    T.StructField("cleared_amount", T.LongType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("event_time", T.TimestampType()),
])

LOAN_PAYS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_category", T.StringType()),
    T.StructField("loan_id", T.StringType()),
    T.StructField("loan_category", T.StringType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("due_amount", T.LongType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("event_time", T.TimestampType()),
])

# The broker envelope of both message feeds.
MESSAGE_ENVELOPE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("data", T.StringType()),
])

SCHEMAS = {
    "card_accounts": CARD_ACCOUNTS,
    "loan_accounts": LOAN_ACCOUNTS,
    "card_stmts": CARD_STMTS,
    "loan_pays": LOAN_PAYS,
    # Rows that land later, with the same columns.
    "card_stmts_next": CARD_STMTS,
    "loan_pays_next": LOAN_PAYS,
    "card_msgs": MESSAGE_ENVELOPE,
    "loan_msgs": MESSAGE_ENVELOPE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def card_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_accounts")


def loan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_accounts")


def card_stmts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_stmts")


def loan_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_pays")


def card_msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_msgs")


def loan_msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_msgs")

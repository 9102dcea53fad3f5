"""Batch jobs over the raw message feeds ``card_msgs`` and ``loan_msgs``.

Every function takes ``(spark, data_dir)``.  Jobs that must keep a quarantine
or publish messages write them under the shared folder (``spark.checkpoint.dir``)
unless a target folder is given, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.windows import DEFAULT_WINDOW_SECONDS
from arrears.operators import delivery as DL
from arrears.operators import detector as D
from arrears.operators import messages as M
from arrears.operators import publish as P
from arrears.session import fresh_dir
from arrears.sources import feeds
from arrears.sources import tables as T


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return feeds.read_feed(spark, T.table_path(data_dir, name))


def json_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return (M.message_field_values(T.card_msgs(spark, data_dir), "card")
            .unionByName(M.message_field_values(T.loan_msgs(spark, data_dir), "loan")))


def to_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.card_amounts(T.card_msgs(spark, data_dir))


def parse_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.due_date_texts(T.loan_msgs(spark, data_dir))


def decode_card_feed(spark: SparkSession, data_dir: str,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Typed card statements of the feed; rejected messages are written to ``quarantine_dir``."""
    good, bad = M.decode_card_feed(T.card_msgs(spark, data_dir))
    bad.write.mode("append").parquet(quarantine_dir or fresh_dir(spark, "quarantine"))
    return good


def decode_loan_feed(spark: SparkSession, data_dir: str,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Typed loan payments of the feed; rejected messages are written to ``quarantine_dir``."""
    good, bad = M.decode_loan_feed(T.loan_msgs(spark, data_dir))
    bad.write.mode("append").parquet(quarantine_dir or fresh_dir(spark, "quarantine"))
    return good


def quarantine_bad_messages(spark: SparkSession, data_dir: str,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Write every unusable message of both feeds to a quarantine folder and return it."""
    target = quarantine_dir or fresh_dir(spark, "quarantine")
    card_bad = M.rejected(_feed(spark, data_dir, "card_msgs"), "card")
    loan_bad = M.rejected(_feed(spark, data_dir, "loan_msgs"), "loan")
    card_bad.unionByName(loan_bad).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def bad_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    card = M.decode_card_records(_feed(spark, data_dir, "card_msgs"), keep=["msg_id"], texts=False)
    loan = M.decode_loan_records(_feed(spark, data_dir, "loan_msgs"), keep=["msg_id"], texts=False)
    return M.bad_message_counts(card, loan)


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return (DL.redelivery_report(T.card_msgs(spark, data_dir), "card")
            .unionByName(DL.redelivery_report(T.loan_msgs(spark, data_dir), "loan")))


def publisher_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    return (DL.publisher_retries(T.card_msgs(spark, data_dir), "card")
            .unionByName(DL.publisher_retries(T.loan_msgs(spark, data_dir), "loan")))


def late_message_report(spark: SparkSession, data_dir: str,
                        window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    # Arrival order comes from the scan's metadata, so read the tables directly.
    card = DL.with_arrival_order(T.read_table(spark, data_dir, "card_msgs"))
    loan = DL.with_arrival_order(T.read_table(spark, data_dir, "loan_msgs"))
    return (DL.late_message_report(card, "card", window_seconds)
            .unionByName(DL.late_message_report(loan, "loan", window_seconds)))


def drop_late_rows(spark: SparkSession, data_dir: str,
                   window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Both feeds without the rows that ``late_message_report`` finds."""
    card = DL.with_arrival_order(T.read_table(spark, data_dir, "card_msgs"))
    loan = DL.with_arrival_order(T.read_table(spark, data_dir, "loan_msgs"))
    return (DL.drop_late_rows(card, "card", window_seconds)
            .unionByName(DL.drop_late_rows(loan, "loan", window_seconds)))


def late_report_corrections(spark: SparkSession, data_dir: str,
                            window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """What late messages would add to, retract from or replace in the streamed report."""
    narrow = ["side", "msg_id", "customer_id", "event_time", "points", "due_month", "personal"]
    card = M.card_feed_contributions(_feed(spark, data_dir, "card_msgs")).select(*narrow).distinct()
    loan = M.loan_feed_contributions(_feed(spark, data_dir, "loan_msgs")).select(*narrow).distinct()
    return DL.late_report_corrections(card.unionByName(loan), drop_late_rows(spark, data_dir, window_seconds), window_seconds)


def feed_contributions(spark: SparkSession, card_path: str, loan_path: str,
                       layout: str = "broker",
                       documented: bool = False) -> tuple[DataFrame, DataFrame]:
    """Both feeds decoded to detector contributions, one row per message id.

    Messages are decoded first and deduplicated on the narrow contribution
    rows, so the shuffle that removes redelivered copies carries a few
    columns instead of whole message texts.  Copies of a message are identical
    deliveries, so their contribution rows are equal and a hash ``distinct``
    (partial before the shuffle) keeps exactly one per message id.  The
    on-time flag (which parses payment dates) is kept only for the documented
    rules, so the default detector does not compute it.
    """
    card = M.card_feed_contributions(feeds.read_feed(spark, card_path, layout=layout))
    loan = M.loan_feed_contributions(feeds.read_feed(spark, loan_path, layout=layout))
    if not documented:
        card = card.withColumn("on_time", F.lit(None).cast("boolean"))
        loan = loan.withColumn("on_time", F.lit(None).cast("boolean"))
    if layout == "broker":
        card, loan = card.distinct(), loan.distinct()
    return card.drop("msg_id"), loan.drop("msg_id")


def detect_defaulters_feeds_batch(spark: SparkSession, data_dir: str,
                                  window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Typed defaulter rows per publish-time window and customer, from both feeds."""
    card, loan = feed_contributions(spark, T.table_path(data_dir, "card_msgs"),
                                    T.table_path(data_dir, "loan_msgs"))
    return D.detect_defaulters(card, loan, window_seconds)


def publish_card_feed(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Encode landed card statements as wire messages, append them to ``folder``, return them."""
    folder = folder or fresh_dir(spark, "feeds/card")
    P.publish_messages(P.card_messages(T.card_stmts(spark, data_dir)), folder)
    return spark.read.schema(feeds.PUBLISHED_LAYOUT).parquet(folder)


def publish_loan_feed(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Encode landed loan payments as wire messages, append them to ``folder``, return them."""
    folder = folder or fresh_dir(spark, "feeds/loan")
    P.publish_messages(P.loan_messages(T.loan_pays(spark, data_dir)), folder)
    return spark.read.schema(feeds.PUBLISHED_LAYOUT).parquet(folder)


def decoded_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Typed card statements read back from a published card folder."""
    rows = M.decode_card_records(feeds.read_feed(spark, folder, layout="published"),
                                 keep=["event_time"])
    return rows.where(F.col("reason").isNull())

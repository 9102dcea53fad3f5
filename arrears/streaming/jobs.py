"""Streaming jobs over the card and loan message feeds.

``detect_defaulters_stream`` is the detector itself: both feeds as streams,
one watermark per source with zero allowed lateness, decoding and validation,
a quarantine for rejected messages, and the four-column report appended to a
table.  The other jobs are the detector's parts and monitors run as streams.

Each ``*_job`` function takes feed paths and returns the running (or, when
bounded, finished) query; the ``(spark, data_dir)`` functions run a bounded
job over ``card_msgs`` and ``loan_msgs`` of ``data_dir`` into a fresh sink and
return the sink's contents.  Read as one micro-batch nothing is late, so their
results equal the batch jobs'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrears.functions.values import parse_dmy
from arrears.functions.windows import DEFAULT_WINDOW_SECONDS, tumbling, window_bounds
from arrears.operators import detector as D
from arrears.operators import episodes as E
from arrears.operators import messages as M
from arrears.session import fresh_dir, fresh_table_name
from arrears.sources import feeds, sinks
from arrears.sources import tables as T
from arrears.streaming.runner import collapse_copies, feed_stream, last_window_end, run_to_folder, start


def _paths(data_dir: str) -> tuple[str, str]:
    return T.table_path(data_dir, "card_msgs"), T.table_path(data_dir, "loan_msgs")


def _usable(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("valid", F.col("reason").isNull() & ~F.col("marker"))


def detector_streams(spark: SparkSession, card_path: str | DataFrame, loan_path: str | DataFrame, state_dir: str, *,
                     window_seconds: int = DEFAULT_WINDOW_SECONDS, bounded: bool = True,
                     flush_time: dt.datetime | None = None, layout: str = "broker",
                     delay: str = "0 seconds", documented: bool = False,
                     timed: bool = False) -> tuple[DataFrame, DataFrame]:
    """The typed detector stream and the quarantine stream of both feeds.

    A feed is a folder or a streaming DataFrame in the feed's layout; a bounded
    run over such a DataFrame needs a ``flush_time``.

    The quarantine stream is stateless: it copies every rejected delivery as it
    arrives, so it needs no watermark, deduplication state or end marker.
    """
    if bounded and flush_time is None:
        if isinstance(card_path, DataFrame) or isinstance(loan_path, DataFrame):
            raise ValueError("a bounded run over a streaming DataFrame needs a flush_time")
        flush_time = last_window_end(spark, [card_path, loan_path], window_seconds, layout, delay)
    # Redelivered copies are collapsed by the detector's per-message aggregation,
    # which combines copies before its shuffle, instead of a deduplication step.
    card = feed_stream(spark, card_path, state_dir, "card", bounded=bounded,
                       flush_time=flush_time, layout=layout, delay=delay)
    loan = feed_stream(spark, loan_path, state_dir, "loan", bounded=bounded,
                       flush_time=flush_time, layout=layout, delay=delay)
    keep = ["msg_id", "event_time", "marker"]
    card_rows = _usable(M.decode_card_records(card, keep=keep, texts=False))
    loan_rows = _usable(M.decode_loan_records(loan, keep=keep, texts=False))
    card_c = D.card_contributions(card_rows, valid=F.col("valid"), keep=["msg_id"])
    loan_c = D.loan_contributions(loan_rows, personal=F.col("is_personal"), valid=F.col("valid"),
                                  keep=["msg_id"], paid_on=parse_dmy(F.col("payment_date")))
    if layout == "broker":
        typed = D.detect_defaulters_per_message(card_c, loan_c, window_seconds, documented=documented, timed=timed)
    else:
        # The published layout has no message ids: every row is its own message.
        typed = D.detect_defaulters(card_c.drop("msg_id"), loan_c.drop("msg_id"), window_seconds,
                                    documented=documented, timed=timed)
    bad = _rejected(spark, card_path, "card", layout).unionByName(
        _rejected(spark, loan_path, "loan", layout))
    return typed, bad


def _rejected(spark: SparkSession, path: str | DataFrame, source: str, layout: str) -> DataFrame:
    return M.rejected(feeds.read_feed(spark, path, streaming=True, layout=layout), source)


def detect_defaulters_stream_job(spark: SparkSession, card_path: str | DataFrame, loan_path: str | DataFrame,
                                 report_table: str,
                                 window_seconds: int = DEFAULT_WINDOW_SECONDS, *,
                                 state_dir: str | None = None, quarantine_dir: str | None = None,
                                 bounded: bool = True, flush_time: dt.datetime | None = None,
                                 layout: str = "broker", delay: str = "0 seconds",
                                 trigger_interval: str = "10 seconds",
                                 partitions: int | None = None,
                                 documented: bool = False) -> list[StreamingQuery]:
    """Run the detector: report rows appended to ``report_table``, rejects to ``quarantine_dir``.

    The table is created with the four-string schema when missing.  Restarting
    with the same ``state_dir`` resumes from the checkpoint: no window is lost
    and none is emitted twice.  A bounded run processes what is available,
    closes every window that ended by ``flush_time`` (default: the end of the last
    window with a message) and stops; otherwise the queries keep running with a
    micro-batch every ``trigger_interval``.  ``partitions`` sets the number of
    state partitions of a new ``state_dir``.  With ``documented``, only months
    paid on time count and four missed instalments make a defaulter.
    """
    state_dir = state_dir or fresh_dir(spark, "streams")
    quarantine_dir = quarantine_dir or f"{state_dir}/quarantine"
    typed, bad = detector_streams(spark, card_path, loan_path, state_dir,
                                  window_seconds=window_seconds, bounded=bounded,
                                  flush_time=flush_time, layout=layout, delay=delay,
                                  documented=documented)
    sinks.ensure_report_table(spark, report_table)
    queries = [start(D.report_columns(typed), f"{state_dir}/checkpoint/report",
                     table=report_table, bounded=bounded, processing_time=trigger_interval,
                     partitions=partitions),
               start(bad, f"{state_dir}/checkpoint/quarantine", path=quarantine_dir,
                     bounded=bounded, processing_time=trigger_interval)]
    if bounded:
        for q in queries:
            q.awaitTermination()
    return queries


def detect_defaulters_stream(spark: SparkSession, data_dir: str,
                             report_table: str | None = None) -> DataFrame:
    """One bounded run of the streaming detector over the feeds; the report table after it."""
    table = report_table or fresh_table_name("defaulter_report_stream")
    card_path, loan_path = _paths(data_dir)
    detect_defaulters_stream_job(spark, card_path, loan_path, table)
    return spark.table(table)


def detect_defaulters_documented_stream(spark: SparkSession, data_dir: str,
                                        report_table: str | None = None) -> DataFrame:
    """As ``detect_defaulters_stream``, judging loans by the months that were paid on time."""
    table = report_table or fresh_table_name("defaulter_report_stream")
    card_path, loan_path = _paths(data_dir)
    detect_defaulters_stream_job(spark, card_path, loan_path, table, documented=True)
    return spark.table(table)


def emit_on_window_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed detector rows, each (window, customer) emitted once when its window closes."""
    state_dir = fresh_dir(spark, "streams")
    typed, _ = detector_streams(spark, *_paths(data_dir), state_dir)
    return run_to_folder(spark, typed, state_dir)


def _messages(spark: SparkSession, data_dir: str, state_dir: str, source: str, window_seconds: int,
              flush_time: dt.datetime | None = None, fields: tuple[str, ...] = ()) -> DataFrame:
    """One feed, one row per message, with ``valid`` and the decoded ``fields`` that are asked for.

    Messages are decoded before copies collapse, so their texts are neither
    shuffled nor held as state.  Markers stay, with ``marker`` true.
    """
    feed = feed_stream(spark, dict(zip(("card", "loan"), _paths(data_dir)))[source], state_dir, source,
                       flush_time=flush_time, window_seconds=window_seconds)
    if fields:
        decode = M.decode_card_records if source == "card" else M.decode_loan_records
        feed = decode(feed, keep=["msg_id", "event_time", "marker"], texts=False)
        feed = feed.withColumn("usable", F.col("reason").isNull())
        fields = ("usable", *fields)
    rows = collapse_copies(feed, window_seconds, fields)
    return rows.withColumn("valid", F.col("usable") & ~F.col("marker")) if fields else rows


def _both_sources(spark: SparkSession, data_dir: str, state_dir: str, window_seconds: int,
                  fields: tuple[str, ...] = ()) -> DataFrame:
    """``_messages`` of both feeds with ``source``; a bounded run ends both at the same time."""
    end = last_window_end(spark, list(_paths(data_dir)), window_seconds)
    card, loan = (_messages(spark, data_dir, state_dir, source, window_seconds, end, fields)
                  .withColumn("source", F.lit(source)) for source in ("card", "loan"))
    return card.unionByName(loan)


def card_points_stream(spark: SparkSession, data_dir: str,
                       window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Final card totals above zero per customer and publish-time window, as a stream."""
    state_dir = fresh_dir(spark, "streams")
    rows = _messages(spark, data_dir, state_dir, "card", window_seconds,
                     fields=("customer_id", "max_credit_limit", "total_spent", "cleared_amount"))
    scored = D.card_contributions(rows, valid=F.col("valid"))
    sums = (scored.groupBy(tumbling(F.col("event_time"), window_seconds).alias("window"),
                           "customer_id")
            .agg(F.sum("points").alias("card_points"))
            .where(F.col("card_points") > 0)
            .select(*window_bounds(), "customer_id", "card_points"))
    return run_to_folder(spark, sums, state_dir)


def loan_verdict_stream(spark: SparkSession, data_dir: str,
                        window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Final personal-loan defaulters per customer and publish-time window, as a stream.

    Non-personal and rejected records stay in the stream with no contribution,
    so they still advance event time.
    """
    state_dir = fresh_dir(spark, "streams")
    rows = _messages(spark, data_dir, state_dir, "loan", window_seconds,
                     fields=("customer_id", "is_personal", "due_date", "payment_date"))
    contrib = D.loan_contributions(rows, personal=F.col("is_personal"), valid=F.col("valid"),
                                   paid_on=parse_dmy(F.col("payment_date")))
    typed = D.detect_defaulters(None, contrib, window_seconds)
    out = typed.select("window_start", "window_end", "customer_id", "missed_payments",
                       "longest_missed_run", F.col("loan_verdict").alias("verdict"))
    return run_to_folder(spark, out, state_dir)


def _one_feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """One feed as ``msg_id, value, event_time`` (the publish time), one row per message."""
    state_dir = fresh_dir(spark, "streams")
    feed = feed_stream(spark, dict(zip(("card", "loan"), _paths(data_dir)))[source], state_dir, source)
    return run_to_folder(spark, collapse_copies(feed).where(~F.col("marker")).select(
        "msg_id", "value", F.col("publish_time").alias("event_time")), state_dir)


def card_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card feed as a stream: one ``msg_id, value, event_time`` row per message."""
    return _one_feed(spark, data_dir, "card")


def loan_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan feed as a stream, read independently of the card feed."""
    return _one_feed(spark, data_dir, "loan")


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's event time, which is its publish time, per source and message id."""
    state_dir = fresh_dir(spark, "streams")
    both = _both_sources(spark, data_dir, state_dir, DEFAULT_WINDOW_SECONDS).where(~F.col("marker"))
    return run_to_folder(spark, both.select("source", "msg_id",
                                            F.col("publish_time").alias("event_time")),
                         state_dir)


def tumbling_window(spark: SparkSession, data_dir: str,
                    window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Every message's epoch-aligned, half-open window of publish time."""
    state_dir = fresh_dir(spark, "streams")
    both = _both_sources(spark, data_dir, state_dir, window_seconds).where(~F.col("marker"))
    w = tumbling(F.col("publish_time"), window_seconds)
    return run_to_folder(spark, both.select("source", "msg_id", w.alias("window"))
                         .select("source", "msg_id", *window_bounds()), state_dir)


def align_streams(spark: SparkSession, data_dir: str,
                  window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Usable card and loan records per window and customer, judged once both sources pass it.

    The union carries both sources' watermarks; under the default ``min``
    policy a window closes only when the slower source has passed its end.
    """
    state_dir = fresh_dir(spark, "streams")
    rows = _both_sources(spark, data_dir, state_dir, window_seconds, ("customer_id",))
    counts = (rows.groupBy(tumbling(F.col("event_time"), window_seconds).alias("window"),
                           "customer_id")
              .agg(F.count_if(F.col("valid") & (F.col("source") == "card")).alias("card_records"),
                   F.count_if(F.col("valid") & (F.col("source") == "loan")).alias("loan_records"))
              .where((F.col("card_records") + F.col("loan_records")) > 0)
              .select(*window_bounds(), "customer_id", "card_records", "loan_records"))
    return run_to_folder(spark, counts, state_dir)


def window_activity_stream(spark: SparkSession, data_dir: str,
                           window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Messages, usable records and distinct customers per source and window, as a stream.

    Distinct customers are counted exactly with two chained windowed
    aggregations: per (source, window, customer), then per (source, window).
    """
    state_dir = fresh_dir(spark, "streams")
    rows = _both_sources(spark, data_dir, state_dir, window_seconds, ("customer_id",))
    per_customer = (rows.groupBy("source", tumbling(F.col("event_time"), window_seconds).alias("window"),
                                 F.when(F.col("valid"), F.col("customer_id")).alias("customer"))
                    .agg(F.count_if(~F.col("marker")).alias("messages"),
                         F.count_if(F.col("valid")).alias("valid")))
    per_window = (per_customer
                  .groupBy("source", tumbling(F.window_time("window"), window_seconds)
                           .alias("window"))
                  .agg(F.sum("messages").alias("messages"), F.sum("valid").alias("valid"),
                       F.count("customer").alias("customers"))
                  .where(F.col("messages") > 0)
                  .select("source", F.col("window.start").alias("window_start"),
                          F.col("messages").cast("bigint").alias("messages"),
                          F.col("valid").cast("bigint").alias("valid"), "customers"))
    return run_to_folder(spark, per_window, state_dir)


def approx_customers_per_window_stream(spark: SparkSession, data_dir: str,
                                       window_seconds: int = DEFAULT_WINDOW_SECONDS,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct card customers per window, as a stream.

    The sketch is the aggregation state, so state per window is fixed (2^14
    registers, about 12 KB, at the default ``rsd``) however many customers it
    holds; with zero lateness only the open windows keep state.  Small windows
    are counted by linear counting over that many registers, so they are exact
    unless two customers share a register (about n^2 / 32768 for n customers).
    """
    state_dir = fresh_dir(spark, "streams")
    rows = _messages(spark, data_dir, state_dir, "card", window_seconds, fields=("customer_id",))
    est = (rows.groupBy(tumbling(F.col("event_time"), window_seconds).alias("window"))
           .agg(F.approx_count_distinct(F.when(F.col("valid"), F.col("customer_id")), rsd)
                .alias("customers"),
                F.count_if(F.col("valid")).alias("valid"))
           .where(F.col("valid") > 0)
           .select(F.col("window.start").alias("window_start"), "customers"))
    return run_to_folder(spark, est, state_dir)


def default_episodes_stream(spark: SparkSession, data_dir: str, pause_seconds: int = E.PAUSE_SECONDS,
                            window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Episodes of flagged windows per customer, each emitted once its pause has passed."""
    state_dir, paths = fresh_dir(spark, "streams"), _paths(data_dir)
    end = last_window_end(spark, list(paths), window_seconds) + dt.timedelta(seconds=pause_seconds + window_seconds + 1)
    typed, _ = detector_streams(spark, *paths, state_dir, window_seconds=window_seconds, flush_time=end, timed=True)
    return run_to_folder(spark, E.default_episodes(typed, pause_seconds, window_seconds), state_dir)


def statement_then_payment_stream(spark: SparkSession, data_dir: str, wait_seconds: int = E.WAIT_SECONDS,
                                  window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Windows with card statements and the loan payments that follow, or nulls once the wait has passed."""
    state_dir = fresh_dir(spark, "streams")
    end = last_window_end(spark, list(_paths(data_dir)), window_seconds) + dt.timedelta(seconds=wait_seconds + window_seconds)
    card, loan = (E.customer_windows(_messages(spark, data_dir, state_dir, source, window_seconds, end, ("customer_id",)),
                                     F.col("valid"), window_seconds) for source in ("card", "loan"))
    return run_to_folder(spark, E.payments_after_statements(card, loan, wait_seconds), state_dir)

"""Alarms for loans whose next instalment fails to arrive in time, as a stream with a timer for each loan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from arrears.functions import rules as R
from arrears.operators import messages as M
from arrears.session import fresh_dir, fresh_table_name
from arrears.sources import sinks
from arrears.sources import tables as T
from arrears.streaming.runner import feed_stream, last_window_end, start

ALARMS = "customer_id string, loan_id string, last_seen timestamp, alarm_time timestamp, missing_months array<int>"
# Months seen up to the last silence, and the moments since with the months of each.
STATE = "seen int, moments array<long>, months array<int>"
ALL_MONTHS = 2 ** R.MONTHS_IN_YEAR - 1


def silences(seen: int, moments: dict[int, int], wait: int, closed: int) -> tuple[int, list[tuple[int, int]]]:
    """Take the moments whose wait ended by ``closed`` out of ``moments``.

    Returns the months seen by then, and each moment that no other followed within
    ``wait``, with the months seen by that time, as long as any was missing.
    """
    found, order = [], sorted(moments)
    for moment, following in zip(order, [*order[1:], None]):
        if moment + wait > closed:
            break
        seen |= moments.pop(moment)
        if seen != ALL_MONTHS and (following is None or following > moment + wait):
            found.append((moment, seen))
    return seen, found


def _watch(wait_seconds: int):
    wait = wait_seconds * 1_000_000

    def watch(loan: tuple[str, str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen, times, months = state.get if state.exists else (0, (), ())
        moments = dict(zip(times, months))
        for batch in batches:
            for at, month in zip(batch["at"].tolist(), batch["month"].tolist()):
                moments[at] = moments.get(at, 0) | month
        # What would lie before the watermark can no longer arrive.
        seen, found = silences(seen, moments, wait, state.getCurrentWatermarkMs() * 1000)
        state.update((seen, list(moments), list(moments.values())))
        if moments:
            state.setTimeoutTimestamp(-(-(min(moments) + wait) // 1000))
        if found:
            last = pd.to_datetime([at for at, _ in found], unit="us", utc=True)
            yield pd.DataFrame({"customer_id": loan[0], "loan_id": loan[1], "last_seen": last, "alarm_time": last + pd.Timedelta(seconds=wait_seconds),
                                "missing_months": [[m for m in range(1, 13) if not known >> (m - 1) & 1] for _, known in found]})
    return watch


def overdue_alarms(feed: DataFrame, wait_seconds: int = 60) -> DataFrame:
    """Alarms of a watermarked loan feed ``msg_id, value, event_time``.

    A loan (customer and loan id) is silent when no valid personal-loan record
    comes within ``wait_seconds`` after one of its records.  Each silence before
    all twelve months were seen gives a row with the months that are missing.
    Repeated messages change nothing.

    State is one row for each loan: a mask of months and the moments whose wait is
    still running.  It stays, so that a later alarm knows the earlier months.
    """
    records = M.decode_loan_records(feed, keep=["event_time"], texts=False)
    usable = records.where(F.col("reason").isNull() & F.col("is_personal") & F.col("loan_id").isNotNull())
    months = usable.select("customer_id", "loan_id", "event_time", F.unix_micros("event_time").alias("at"),
                           R.month_bit(F.month("due_date")).alias("month"))
    return months.groupBy("customer_id", "loan_id").applyInPandasWithState(
        _watch(wait_seconds), ALARMS, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def overdue_alarm_job(spark: SparkSession, loan_path: str | DataFrame, table: str, wait_seconds: int = 60, *,
                      state_dir: str | None = None, bounded: bool = True, end_time: dt.datetime | None = None,
                      layout: str = "broker", delay: str = "0 seconds", trigger_interval: str = "10 seconds",
                      partitions: int | None = None) -> StreamingQuery:
    """Append alarms to ``table``, which is created when missing.

    A restart with the same ``state_dir`` loses no alarm and raises none twice.  A
    bounded run raises all alarms that are open at its end, as no more messages
    can be waited for; messages that a later run finds from before that ``end_time``
    (default: when the last message's wait ends) are late and left out.
    """
    state_dir = state_dir or fresh_dir(spark, "streams")
    if bounded and end_time is None and not isinstance(loan_path, DataFrame):
        end_time = last_window_end(spark, [loan_path], 1, layout) + dt.timedelta(seconds=wait_seconds + 1)
    feed = feed_stream(spark, loan_path, state_dir, "loan", bounded=bounded, flush_time=end_time, layout=layout, delay=delay)
    sinks.ensure_table(spark, table, ALARMS)
    query = start(overdue_alarms(feed, wait_seconds), f"{state_dir}/checkpoint/alarms", table=table, bounded=bounded,
                  processing_time=trigger_interval, partitions=partitions)
    if bounded:
        query.awaitTermination()
    return query


def overdue_alarm_stream(spark: SparkSession, data_dir: str, table: str | None = None, wait_seconds: int = 60) -> DataFrame:
    """One bounded run over the loan feed; the table of alarms after it."""
    table = table or fresh_table_name("overdue_alarms")
    overdue_alarm_job(spark, T.table_path(data_dir, "loan_msgs"), table, wait_seconds)
    return spark.table(table)

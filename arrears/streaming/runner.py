"""Running feed streams, bounded or continuous, with checkpointed sinks.

A bounded run (``availableNow``) reads everything published so far and stops.
Spark's watermark only moves when data arrives, so the windows holding the
newest messages would stay open at the end of such a run.  To close them, a
bounded run appends one *end-of-run marker* per source to a marker folder in
the query's checkpoint: a row with no message whose event time is the run's
flush time.  That is the end of the last window that holds a message, whatever
the clock says, so that the newest messages count and a later run on the same
checkpoint still takes everything published after it.  The marker advances that source's watermark past every
window that ended by the flush time; it is never decoded, counted or
quarantined.  A continuous run reads the markers too, so both kinds of run can
share a checkpoint.

Windowed steps hold rows until the watermark passes their window, so every
windowed stream here is bounded with markers.  Markers are ordinary files read
by their own file stream, so they are part of
the checkpointed offsets: a restart neither re-reads an old marker nor loses a
window, and the sinks are Spark's exactly-once file and table sinks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrears.functions.windows import DEFAULT_WINDOW_SECONDS, tumbling
from arrears.session import fresh_dir
from arrears.sources import feeds, sinks


def last_window_end(spark: SparkSession, paths: list[str], window_seconds: int,
                    layout: str = "broker", delay: str = "0 seconds") -> dt.datetime:
    """When the last window with a message in any of the feeds may be closed.

    Reads the publish times only.  Feeds without messages give the epoch.
    """
    times = None
    for path in paths:
        feed = feeds.read_feed(spark, path, layout=layout).select("event_time")
        times = feed if times is None else times.unionByName(feed)
    latest = times.agg(F.max("event_time").alias("t"))
    end = (F.floor(F.unix_seconds("t") / window_seconds) + 1) * window_seconds
    closed = F.timestamp_seconds(end) + F.expr(f"INTERVAL {delay}")
    seconds = latest.select(F.unix_seconds(closed)).first()[0]
    return dt.datetime.fromtimestamp(seconds or 0, dt.timezone.utc)


def write_end_marker(spark: SparkSession, marker_dir: str, flush_time: dt.datetime) -> None:
    """Append one marker row at ``flush_time`` to ``marker_dir`` (naive times are UTC)."""
    if flush_time.tzinfo is None:
        flush_time = flush_time.replace(tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([(None, flush_time)], feeds.PUBLISHED_LAYOUT)
    row.coalesce(1).write.mode("append").parquet(marker_dir)


def feed_stream(spark: SparkSession, path: str | DataFrame, state_dir: str, name: str, *,
                bounded: bool = True, flush_time: dt.datetime | None = None,
                layout: str = "broker", delay: str = "0 seconds",
                window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """A watermarked feed stream ``msg_id, value, event_time, marker`` for one source.

    A bounded run adds an end-of-run marker (``marker`` true on it) at
    ``flush_time``, by default the end of the feed's last window with a message.
    Streams that are judged together need a common ``flush_time``, and a
    streaming DataFrame always needs one.  A continuous run adds a marker at the
    epoch, which moves nothing.
    """
    stream = feeds.read_feed(spark, path, streaming=True, layout=layout) \
        .withColumn("marker", F.lit(False))
    marker_dir = f"{state_dir}/end_markers/{name}"
    if not bounded:
        flush_time = dt.datetime.fromtimestamp(0, dt.timezone.utc)
    elif flush_time is None:
        if isinstance(path, DataFrame):
            raise ValueError("a bounded run over a streaming DataFrame needs a flush_time")
        flush_time = last_window_end(spark, [path], window_seconds, layout, delay)
    write_end_marker(spark, marker_dir, flush_time)
    markers = spark.readStream.schema(feeds.PUBLISHED_LAYOUT).parquet(marker_dir)
    stream = stream.unionByName(feeds.normalise_feed(markers, "published")
                                .withColumn("marker", F.lit(True)))
    return feeds.with_watermark(stream, delay)


def collapse_copies(stream: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                    columns: tuple[str, ...] = ("value",)) -> DataFrame:
    """One row per message of a watermarked feed stream, emitted when its window closes.

    ``columns`` are what later steps need of a message: its text, or fields
    decoded from it, which are shorter to shuffle and to hold.  Copies of a
    message are identical deliveries, so a windowed distinct over ``msg_id`` and
    these columns keeps one; unlike a streaming deduplication it combines copies
    before its shuffle, so a message delivered a great many times still costs
    one row per task.  Copies arriving after the window closed are dropped.

    Output: ``msg_id``, ``columns``, ``publish_time, marker`` and ``event_time``, the
    window's ``window_time``, which carries the watermark for later windowed
    steps and lies in the same window as the publish time.
    """
    window = tumbling(F.col("event_time"), window_seconds)
    # The publish time rides along as microseconds: a stream has one event-time
    # column, and here that is the window.
    published = F.unix_micros("event_time").alias("published")
    # ``marker`` is an aggregate, not a grouping key: a later filter on it must
    # not be pushed below the watermark, or markers would stop advancing it.
    return (stream.groupBy(window.alias("window"), "msg_id", *columns, published)
            .agg(F.max("marker").alias("marker"))
            .select("msg_id", *columns, F.timestamp_micros("published").alias("publish_time"),
                    "marker", F.window_time("window").alias("event_time")))


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start(df: DataFrame, checkpoint: str, *, path: str | None = None, table: str | None = None,
          bounded: bool = True, output_mode: str = "append",
          processing_time: str = "10 seconds", partitions: int | None = None) -> StreamingQuery:
    """Start a query into a parquet folder or the report table.

    The query's state partitions (``partitions``, default the session's shuffle
    partitions) are fixed in its checkpoint when it first starts; a restart
    keeps them.
    """
    spark = df.sparkSession
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if bounded
              else writer.trigger(processingTime=processing_time))
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    # A query copies the session's settings when it starts, so the setting is
    # only changed around the start call.
    spark.conf.set(_SHUFFLE_PARTITIONS, str(partitions or previous))
    try:
        if table is not None:
            return writer.foreachBatch(sinks.batch_appender(spark, table, checkpoint)).start()
        return writer.format("parquet").start(path)
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)


def run_to_folder(spark: SparkSession, df: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Run a bounded stream into a fresh parquet folder and return the folder's contents."""
    state_dir = state_dir or fresh_dir(spark, "streams")
    out = f"{state_dir}/output"
    query = start(df, f"{state_dir}/checkpoint", path=out)
    query.awaitTermination()
    return spark.read.parquet(out)

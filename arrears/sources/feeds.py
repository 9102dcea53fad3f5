"""Card and loan message feeds, in batch or as streams.

A feed is a folder (or single file) of parquet in the broker envelope
``msg_id, publish_time, ordering_key, data``, or in the published layout
``value, event_time`` that the publish jobs write.  Either way a source yields
``msg_id, value, event_time``: the message text and its event time, which is
the broker's publish time; no payload date ever sets event time.

Delivery is at least once: a redelivered message repeats its ``msg_id`` and
publish time.  ``dedupe_messages`` keeps one copy; in a stream it does so with
state bounded by the watermark, which also discards rows of windows that have
already closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.sources.tables import MESSAGE_ENVELOPE

PUBLISHED_LAYOUT = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

FEED_COLUMNS = ["msg_id", "value", "event_time"]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts.

    The streaming source lists folders; a single file is turned into a glob that
    matches only that file.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_feed(spark: SparkSession, path: str | DataFrame, *, streaming: bool = False,
              layout: str = "broker", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed as ``msg_id, value, event_time``.

    ``path`` may also be a DataFrame in the feed's layout, such as a stream of
    any other source.
    """
    if isinstance(path, DataFrame):
        return normalise_feed(path, layout)
    schema = MESSAGE_ENVELOPE if layout == "broker" else PUBLISHED_LAYOUT
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.parquet(stream_path(spark, path))
    else:
        raw = spark.read.schema(schema).parquet(path)
    return normalise_feed(raw, layout)


def normalise_feed(raw: DataFrame, layout: str = "broker") -> DataFrame:
    """Envelope -> ``msg_id, value, event_time``."""
    if layout == "broker":
        return raw.select("msg_id", F.col("data").alias("value"),
                          F.col("publish_time").alias("event_time"))
    return raw.select(F.lit(None).cast("bigint").alias("msg_id"), "value", "event_time")


def with_watermark(feed: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Event-time watermark of one source; zero allowed lateness by default."""
    return feed.withWatermark("event_time", delay)


def dedupe_messages(feed: DataFrame, key: str = "msg_id") -> DataFrame:
    """Keep one row per message id.

    On a stream the key includes ``event_time`` (copies share it), so state is
    evicted once the watermark passes; the stream must carry a watermark.
    """
    if feed.isStreaming:
        return feed.dropDuplicates([key, "event_time"])
    return feed.dropDuplicates([key])


def feed_source(spark: SparkSession, path: str, *, streaming: bool = False,
                layout: str = "broker", delay: str = "0 seconds",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed read, watermarked when streaming, with redelivered copies collapsed.

    In batch, copies collapse with a partial aggregation on the message id.  On
    a stream they collapse with the windowed distinct of
    ``arrears.streaming.runner.collapse_copies``, which also combines copies
    before its shuffle; rows then carry ``publish_time`` and the window time as
    ``event_time``.  The published layout carries no message id, so each row
    is its own message.
    """
    feed = read_feed(spark, path, streaming=streaming, layout=layout,
                     max_files_per_trigger=max_files_per_trigger)
    if layout != "broker":
        return with_watermark(feed, delay) if streaming else feed
    if streaming:
        from arrears.streaming.runner import collapse_copies

        marked = with_watermark(feed, delay).withColumn("marker", F.lit(False))
        return collapse_copies(marked).drop("marker")
    return dedupe_messages(feed)


def card_source(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """The card statement feed, one row per message."""
    return feed_source(spark, path, **kwargs)


def loan_source(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """The loan payment feed, one row per message, read independently of the card feed."""
    return feed_source(spark, path, **kwargs)

"""At-least-once delivery measures over raw feeds (broker envelope).

Row order in a feed file is arrival order.  It is read from the parquet scan's
``_metadata``: files by modification time and path, rows by their index, never
from a driver-side sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import rules as R
from arrears.functions.windows import DEFAULT_WINDOW_SECONDS, tumbling
from arrears.operators.loans import judge_profile


def redelivery_report(msgs: DataFrame, source: str) -> DataFrame:
    """Rows, distinct messages, redelivered copies, distinct payloads and retried payloads.

    Copies of a message share its payload, so one pass grouped by (payload,
    message id) and then by payload yields every measure.  Payloads are told
    apart by a 256-bit digest, so no message text is shuffled.
    """
    per_message = (msgs.groupBy(F.unhex(F.sha2("data", 256)).alias("payload"), "msg_id")
                   .agg(F.count(F.lit(1)).alias("rows")))
    per_payload = per_message.groupBy("payload").agg(F.sum("rows").alias("rows"),
                                                   F.count(F.lit(1)).alias("ids"))
    return per_payload.agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.sum("ids").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("ids") >= 2).alias("retried_payloads"),
    ).select(F.lit(source).alias("source"), "row_count", "messages",
             (F.col("row_count") - F.col("messages")).alias("redelivered"),
             "payloads", "retried_payloads")


def publisher_retries(msgs: DataFrame, source: str) -> DataFrame:
    """Payloads published under two or more message ids, with first and last publish.

    Payloads are compared by a 256-bit digest.  Only the first message of each
    retried one is then looked up for its text.
    """
    digest = F.unhex(F.sha2("data", 256)).alias("payload")
    published = F.struct("publish_time", "msg_id")
    retried = (msgs.select(digest, "publish_time", "msg_id").groupBy("payload")
               .agg(F.count_distinct("msg_id").alias("copies"),
                    F.min("publish_time").alias("first_publish"),
                    F.max("publish_time").alias("last_publish"),
                    F.min(published).alias("first"))
               .where(F.col("copies") >= 2))
    texts = msgs.select(F.col("msg_id").alias("first_id"), digest, "data")
    return (retried.withColumn("first_id", F.col("first.msg_id"))
            .join(texts, ["first_id", "payload"]).dropDuplicates(["payload"])
            .select(F.lit(source).alias("source"), "data", "copies", "first_publish",
                    "last_publish", F.col("first.msg_id").alias("first_msg_id")))


def with_arrival_order(msgs: DataFrame) -> DataFrame:
    """Add ``file`` and ``row_index``: a message's position in arrival order.

    Must be applied directly to a parquet scan, which supplies ``_metadata``.
    """
    return msgs.select("*", F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("row_index"))


def with_high_water(ordered: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                    block_rows: int = 1 << 20) -> DataFrame:
    """``msg_id, publish_time, high_water, late`` of every row.

    A row is late if an earlier-arriving message passed its window's end.
    ``high_water`` is the largest publish time among all earlier rows.  The
    running maximum is computed in two levels so no step sees the whole feed:
    rows are cut into blocks of ``block_rows`` in arrival order; each block's
    maximum is taken in parallel; the prefix maximum of earlier blocks is taken
    over the block table (one row per block, so ``rows / block_rows`` rows);
    and each block finishes with a running maximum over its own rows.
    """
    rows = ordered.select("msg_id", "publish_time", "file", "row_index",
                          F.floor(F.col("row_index") / block_rows).alias("block"))
    blocks = rows.groupBy("file", "block").agg(F.max("publish_time").alias("block_max"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("file", "block", F.max("block_max").over(before).alias("prior_max"))
    inside = (Window.partitionBy("file", "block").orderBy("row_index")
              .rowsBetween(Window.unboundedPreceding, -1))
    with_prefix = rows.join(prefix, ["file", "block"])
    high = F.greatest(F.col("prior_max"), F.max("publish_time").over(inside))
    width = window_seconds * 1_000_000
    micros = F.unix_micros("publish_time")
    window_end = micros - F.pmod(micros, F.lit(width)) + width
    late = F.col("high_water") >= F.timestamp_micros(window_end.cast("bigint"))
    return (with_prefix.select("msg_id", "publish_time", high.alias("high_water"))
            .withColumn("late", F.coalesce(late, F.lit(False))))


def drop_late_rows(ordered: DataFrame, source: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                   block_rows: int = 1 << 20) -> DataFrame:
    """Messages with a row that came before their window closed, each once, as ``source, msg_id, event_time``."""
    return (with_high_water(ordered, window_seconds, block_rows).where(~F.col("late"))
            .select(F.lit(source).alias("source"), "msg_id", F.col("publish_time").alias("event_time")).distinct())


def late_message_report(ordered: DataFrame, source: str,
                        window_seconds: int = DEFAULT_WINDOW_SECONDS,
                        block_rows: int = 1 << 20) -> DataFrame:
    """Messages that arrive after an earlier-arriving message passed their window end."""
    return (with_high_water(ordered, window_seconds, block_rows).where("late")
            .select(F.lit(source).alias("source"), "msg_id", "publish_time", "high_water",
                    ((F.unix_micros("high_water") - F.unix_micros("publish_time")) / 1e6)
                    .alias("lateness_seconds")))


def late_report_corrections(rows: DataFrame, in_time: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Windows and customers that late messages would change, judged without and with them.

    ``rows`` are detector contributions, one for each message (``msg_id, side``);
    ``in_time`` has the messages that came before their window closed, as
    ``drop_late_rows`` returns them.  Both judgements are summed up in one pass.
    """
    marked = rows.join(in_time.select(F.col("source").alias("side"), "msg_id", F.lit(True).alias("in_time")),
                       ["side", "msg_id"], "left")
    in_time_only = {"streamed": F.coalesce("in_time", F.lit(False)), "corrected": F.lit(True)}
    sums = [column for name, counted in in_time_only.items() for column in (
        F.coalesce(F.sum(F.when(counted, F.col("points"))), F.lit(0)).alias(f"{name}_card_points"),
        F.count_if(counted & F.col("personal")).alias(f"{name}_n"),
        F.bit_or(F.when(counted, R.month_bit(F.col("due_month")))).alias(f"{name}_mask"))]
    groups = marked.groupBy(tumbling(F.col("event_time"), window_seconds).alias("window"), "customer_id").agg(*sums)
    judged = groups.select(
        F.col("window.start").alias("window_start"), "customer_id", "streamed_card_points", "corrected_card_points",
        *[judge_profile(F.col(f"{name}_n"), F.col(f"{name}_mask"))["verdict"].alias(f"{name}_loan_verdict") for name in in_time_only])
    streamed, corrected = ((F.col(f"{name}_card_points") == 0) & (F.col(f"{name}_loan_verdict") == 0) for name in in_time_only)
    differs = ((F.col("streamed_card_points") != F.col("corrected_card_points"))
               | (F.col("streamed_loan_verdict") != F.col("corrected_loan_verdict")))
    return judged.where(differs).withColumn("change", F.when(streamed, "add").when(corrected, "retract").otherwise("replace"))

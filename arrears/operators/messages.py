"""Feed message operators: positional decoding, validation and quarantine.

Input is a feed frame with ``msg_id, value, event_time`` (see
``arrears.sources.feeds``).  Keys of a message are ignored: values bind to
fields by position.  Each decoded row carries ``reason``, null when the record
is usable and otherwise the first check it fails, in this order:

* ``not_json``        the text is not exactly one JSON object
* ``field_count``     not exactly 8 card or 7 loan values once repeated keys merge
* ``bad_customer_id`` the first value is not a JSON string
* ``bad_amount``      a card limit, spend or cleared amount is not an integer
* ``bad_due_date``    a personal loan's due date is not a real d-m-yyyy date

Invalid rows are never filtered before an aggregation: they contribute
nothing, so on a stream they still advance event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.detector import card_contributions, loan_contributions
from arrears.functions.json import (entry_text, entry_value, is_json_string, json_entries,
                                   json_values, member_count, object_members, parse_object)
from arrears.functions.text import is_personal_category, strip_ws
from arrears.functions.values import parse_dmy, to_amount

CARD_FIELDS = ["customer_id", "relationship_no", "card_type", "max_credit_limit",
               "total_spent", "cash_withdrawn", "cleared_amount", "last_date"]
LOAN_FIELDS = ["customer_id", "customer_category", "loan_id", "loan_category",
               "due_date", "due_amount", "payment_date"]

REASONS = ["not_json", "field_count", "bad_customer_id", "bad_amount", "bad_due_date"]


def _entries(feed: DataFrame, keep: list[str], texts: bool = True) -> DataFrame:
    """Parse each message once, behind a generator.

    A filter on a decoded field (``reason IS NULL``) would otherwise be pushed
    below the parse with the parse inlined into it once per field reference.
    The parsed map is produced by a one-element generator: predicates on a
    generator's output stay above it, and the expressions above read the map
    as a column, so the JSON is parsed exactly once per message.
    """
    parsed = feed.select(*keep, "value",
                         F.explode(F.array(parse_object(F.col("value"), texts))).alias("m"))
    return parsed.select(*keep, object_members(F.col("m"), F.col("value"), texts).alias("e"))


def decode_card_records(feed: DataFrame, keep: list[str] | None = None,
                        texts: bool = True) -> DataFrame:
    """Bind card message values by position and validate them.

    Adds the eight card fields (amounts the rules read as ``bigint``, other
    values as text) and ``reason``; all other input columns in ``keep`` are
    carried along.  ``texts=False`` parses each message once and renders
    non-string text fields from the typed reading; validation and every field
    the rules read are the same either way.
    """
    keep = keep if keep is not None else feed.columns
    e = F.col("e")
    v = {name: entry_value(e, i + 1) for i, name in enumerate(CARD_FIELDS)}
    t = {name: entry_text(e, i + 1) for i, name in enumerate(CARD_FIELDS)}
    amounts = {name: to_amount(v[name]) for name in ("max_credit_limit", "total_spent",
                                                     "cleared_amount")}
    decoded = _entries(feed, keep, texts).select(
        *keep, "e",
        t["customer_id"].alias("customer_id"),
        is_json_string(v["customer_id"]).alias("_cid_ok"),
        t["relationship_no"].alias("relationship_no"),
        t["card_type"].alias("card_type"),
        *[a.alias(n) for n, a in amounts.items()],
        t["cash_withdrawn"].alias("cash_withdrawn"),
        t["last_date"].alias("last_date"),
    )
    amounts_ok = (F.col("max_credit_limit").isNotNull() & F.col("total_spent").isNotNull()
                  & F.col("cleared_amount").isNotNull())
    reason = (F.when(F.col("e").isNull(), "not_json")
              .when(member_count(F.col("e")) != len(CARD_FIELDS), "field_count")
              .when(~F.col("_cid_ok"), "bad_customer_id")
              .when(~amounts_ok, "bad_amount"))
    return decoded.select(*keep, *CARD_FIELDS, reason.alias("reason"))


def decode_loan_records(feed: DataFrame, keep: list[str] | None = None,
                        texts: bool = True) -> DataFrame:
    """Bind loan message values by position and validate them.

    Adds the seven loan fields (``due_date`` as a date, other values as text),
    ``is_personal`` and ``reason``; ``texts`` as in ``decode_card_records``.
    """
    keep = keep if keep is not None else feed.columns
    e = F.col("e")
    v = {name: entry_value(e, i + 1) for i, name in enumerate(LOAN_FIELDS)}
    t = {name: entry_text(e, i + 1) for i, name in enumerate(LOAN_FIELDS)}
    decoded = _entries(feed, keep, texts).select(
        *keep, "e",
        t["customer_id"].alias("customer_id"),
        is_json_string(v["customer_id"]).alias("_cid_ok"),
        t["customer_category"].alias("customer_category"),
        t["loan_id"].alias("loan_id"),
        t["loan_category"].alias("loan_category"),
        F.coalesce(is_json_string(v["loan_category"])
                   & is_personal_category(t["loan_category"]),
                   F.lit(False)).alias("is_personal"),
        parse_dmy(t["due_date"]).alias("due_date"),
        t["due_amount"].alias("due_amount"),
        t["payment_date"].alias("payment_date"),
    )
    reason = (F.when(F.col("e").isNull(), "not_json")
              .when(member_count(F.col("e")) != len(LOAN_FIELDS), "field_count")
              .when(~F.col("_cid_ok"), "bad_customer_id")
              .when(F.col("is_personal") & F.col("due_date").isNull(), "bad_due_date"))
    return decoded.select(*keep, *LOAN_FIELDS, "is_personal", reason.alias("reason"))


def decode_card_feed(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw card messages (broker envelope) into typed statements and a quarantine."""
    feed = msgs.select("msg_id", "publish_time", F.col("data").alias("value"))
    rows = decode_card_records(feed, keep=["msg_id", "publish_time", "value"])
    good = rows.where(F.col("reason").isNull()).select("msg_id", "publish_time", *CARD_FIELDS)
    return good, quarantine(rows, "card")


def decode_loan_feed(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw loan messages (broker envelope) into typed payments and a quarantine."""
    feed = msgs.select("msg_id", "publish_time", F.col("data").alias("value"))
    rows = decode_loan_records(feed, keep=["msg_id", "publish_time", "value"])
    good = rows.where(F.col("reason").isNull()).select(
        "msg_id", "publish_time", *LOAN_FIELDS[:4], "is_personal", *LOAN_FIELDS[4:])
    return good, quarantine(rows, "loan")


def quarantine(decoded: DataFrame, source: str) -> DataFrame:
    """Rejected rows of a decoded feed: ``source, msg_id, publish_time, data, reason``."""
    return decoded.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "msg_id", "publish_time",
        F.col("value").alias("data"), "reason")


def rejected(feed: DataFrame, source: str) -> DataFrame:
    """The quarantine of a feed ``msg_id, value, event_time``; messages are parsed once, for the reason only."""
    decode = decode_card_records if source == "card" else decode_loan_records
    rows = decode(feed, keep=["msg_id", "event_time", "value"], texts=False)
    return quarantine(rows.withColumnRenamed("event_time", "publish_time"), source)


def message_field_values(msgs: DataFrame, source: str) -> DataFrame:
    """Each message's values in document order, keys discarded; null unless one JSON object."""
    return msgs.select(F.lit(source).alias("source"), "msg_id",
                       json_values(F.col("data")).alias("field_values"))


def card_amounts(msgs: DataFrame) -> DataFrame:
    """The three amounts the card rules read, as integers, for messages of exactly 8 values."""
    e = F.col("e")
    text = F.col("data")
    parsed = msgs.select("msg_id", object_members(parse_object(text, False), text, False).alias("e"))
    return (parsed.where(member_count(e) == len(CARD_FIELDS))
            .select("msg_id",
                    to_amount(entry_value(e, 4)).alias("max_credit_limit"),
                    to_amount(entry_value(e, 5)).alias("total_spent"),
                    to_amount(entry_value(e, 7)).alias("cleared_amount"))
            .withColumn("ok", F.col("max_credit_limit").isNotNull()
                        & F.col("total_spent").isNotNull()
                        & F.col("cleared_amount").isNotNull()))


def due_date_texts(msgs: DataFrame) -> DataFrame:
    """The fifth value of loan messages with at least 5 values, raw and read as a date."""
    e = F.col("e")
    parsed = msgs.select("msg_id", json_entries(F.col("data")).alias("e"))
    raw = entry_text(e, 5)
    return (parsed.where(member_count(e) >= 5)
            .select("msg_id", raw.alias("raw"))
            .select("msg_id", "raw", parse_dmy(F.col("raw")).alias("due_date")))


def category_texts(categories: DataFrame) -> DataFrame:
    """Distinct raw category texts, stripped, and whether each counts as a personal loan."""
    return (categories.where(F.col("raw").isNotNull()).distinct()
            .select("raw", strip_ws(F.col("raw")).alias("stripped"),
                    is_personal_category(F.col("raw")).alias("is_personal")))


def bad_message_counts(card_decoded: DataFrame, loan_decoded: DataFrame) -> DataFrame:
    """Messages per source and reason ('ok' for usable ones), with their share of the source."""
    rows = (card_decoded.select(F.lit("card").alias("source"), "reason")
            .unionByName(loan_decoded.select(F.lit("loan").alias("source"), "reason")))
    counts = (rows.groupBy("source", F.coalesce(F.col("reason"), F.lit("ok")).alias("reason"))
              .agg(F.count(F.lit(1)).alias("messages")))
    totals = counts.groupBy("source").agg(F.sum("messages").alias("total"))
    # Both sides hold at most one row per source and reason.
    return (counts.join(F.broadcast(totals), "source")
            .select("source", "reason", "messages",
                    (F.col("messages") / F.col("total")).alias("share")))


def card_feed_contributions(feed: DataFrame, keep: list[str] = ("msg_id",)) -> DataFrame:
    """Decoded card messages as detector contributions; rejected records contribute nothing."""
    rows = decode_card_records(feed, keep=[*keep, "event_time"], texts=False)
    return card_contributions(rows, valid=F.col("reason").isNull(), keep=list(keep))


def loan_feed_contributions(feed: DataFrame, keep: list[str] = ("msg_id",)) -> DataFrame:
    """Decoded loan messages as detector contributions; rejected records contribute nothing."""
    rows = decode_loan_records(feed, keep=[*keep, "event_time"], texts=False)
    return loan_contributions(rows, personal=F.col("is_personal"),
                              valid=F.col("reason").isNull(), keep=list(keep),
                              paid_on=parse_dmy(F.col("payment_date")))

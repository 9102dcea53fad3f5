"""Episodes of default, and loan payments after statements, against plain searches."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from arrears.operators.messages import decode_card_feed, decode_loan_feed
from arrears.sources.tables import card_msgs, loan_msgs
from arrears.streaming import jobs

T0 = dt.datetime(2024, 1, 1)
TYPED = ("customer_id string, window_start timestamp, window_end timestamp, event_time timestamp, card_points long, "
         "missed_payments int, loan_verdict int")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _windows(decoded, seconds):
    """Records of each customer by window, each message once."""
    counts = defaultdict(Counter)
    for r in decoded.select("msg_id", "customer_id", F.unix_seconds("publish_time").alias("at")).distinct().collect():
        counts[r.customer_id][r.at // seconds * seconds] += 1
    return counts


def test_statements_meet_the_payments_that_follow(spark, small_dir, odd_dir):
    for folder, wait in ((small_dir, 600), (odd_dir, 60)):
        stated = _windows(decode_card_feed(card_msgs(spark, folder))[0], 60)
        paid = _windows(decode_loan_feed(loan_msgs(spark, folder))[0], 60)
        want = Counter()
        for customer, windows in stated.items():
            for at, n in windows.items():
                after = [(later, m) for later, m in paid[customer].items() if at <= later <= at + wait]
                want.update((customer, at, n, later, m) for later, m in after or [(None, None)])
        found = jobs.statement_then_payment_stream(spark, folder, wait)
        assert _rows(found.select("customer_id", F.unix_seconds("statement_window"), "statements", F.unix_seconds("payment_window"), "payments")) == want
        assert any(row[3] for row in want) and any(not row[3] for row in want)

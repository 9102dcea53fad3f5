"""The alarm stream against a plain loop over each loan's records, and its restarts."""

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from arrears.operators.messages import decode_loan_feed
from arrears.sources.tables import MESSAGE_ENVELOPE, loan_msgs
from arrears.streaming.alarms import overdue_alarm_job, overdue_alarm_stream, silences

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted((r.customer_id, r.loan_id, r.last_seen, r.alarm_time, tuple(r.missing_months)) for r in df.collect())


def plain(records, wait):
    """Alarms by looking at every record's loan after the fact."""
    loans = defaultdict(list)
    for customer, loan, at, month in records:
        loans[customer, loan].append((at, month))
    found, wait = [], dt.timedelta(seconds=wait)
    for (customer, loan), seen in loans.items():
        for at in {at for at, _ in seen}:
            missing = tuple(m for m in range(1, 13) if m not in {month for t, month in seen if t <= at})
            if missing and not any(at < t <= at + wait for t, _ in seen):
                found.append((customer, loan, at, at + wait, missing))
    return sorted(found)


def test_alarms_equal_a_plain_search(spark, small_dir, odd_dir):
    for folder, wait in ((small_dir, 60), (odd_dir, 7)):
        good, _ = decode_loan_feed(loan_msgs(spark, folder))
        records = good.where("is_personal and loan_id is not null").select("customer_id", "loan_id", "publish_time", F.month("due_date")).collect()
        want = plain(records, wait)
        assert rows(overdue_alarm_stream(spark, folder, wait_seconds=wait)) == want and want


def test_silence_ends_with_the_last_moment_of_the_wait():
    moments = {0: 1, 60: 2, 121: 4, 300: 8}
    seen, found = silences(0, moments, 60, 200)
    assert (seen, found, moments) == (7, [(60, 3), (121, 7)], {300: 8})


def _publish(spark, folder, loan, seconds, months):
    data = [json.dumps({"a": "CT1", "b": "x", "c": loan, "d": "Personal_Loan", "e": f"05-{m:02d}-2019", "f": 1, "g": ""}) for m in months]
    at = T0 + dt.timedelta(seconds=seconds)
    spark.createDataFrame([(seconds * 100 + k, at, None, text) for k, text in enumerate(data)], MESSAGE_ENVELOPE).write.mode("append").parquet(folder)


def test_restarts_raise_each_alarm_once(spark, tmp_path):
    """Made-up payments in three runs over one checkpoint; the second run finds nothing new."""
    feed, table, state = str(tmp_path / "feed"), "alarms_of_three_runs", str(tmp_path / "state")
    _publish(spark, feed, "L1", 0, range(1, 7))
    _publish(spark, feed, "L2", 5, range(1, 13))
    for _ in range(2):
        overdue_alarm_job(spark, feed, table, state_dir=state)
        assert [(r[1], r[4]) for r in rows(spark.table(table))] == [("L1", (7, 8, 9, 10, 11, 12))]
    _publish(spark, feed, "L1", 500, (7, 8))
    _publish(spark, feed, "L1", 530, (9, 10))
    _publish(spark, feed, "L1", 900, (11, 12))
    overdue_alarm_job(spark, feed, table, state_dir=state)
    assert [(r[1], (r[2] - T0.replace(tzinfo=r[2].tzinfo)).seconds, r[4]) for r in rows(spark.table(table))] == [
        ("L1", 0, (7, 8, 9, 10, 11, 12)), ("L1", 530, (11, 12))]

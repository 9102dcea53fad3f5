"""Streaming jobs: stream equals batch, watermark alignment, late rows and restarts."""

import datetime as dt
import json
import time
import uuid
from collections import Counter

from pyspark.sql import functions as F

from arrears.operators import detector as D
from arrears.plans import feeds as FP
from arrears.sources.tables import MESSAGE_ENVELOPE
from arrears.streaming import jobs as S

T0 = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_detector_equals_batch(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        streamed = S.detect_defaulters_stream(spark, folder)
        batch = D.report_columns(FP.detect_defaulters_feeds_batch(spark, folder))
        assert streamed.columns == batch.columns
        assert _rows(streamed) == _rows(batch)
        assert sum(_rows(batch).values()) > 0


def test_stream_parts_equal_batch(spark, small_dir):
    typed = FP.detect_defaulters_feeds_batch(spark, small_dir)
    emitted = S.emit_on_window_close(spark, small_dir)
    assert _rows(emitted.select(*typed.columns)) == _rows(typed)
    card_side = S.card_points_stream(spark, small_dir)
    card_batch = FP.feed_contributions(spark, f"{small_dir}/card_msgs.parquet",
                                       f"{small_dir}/loan_msgs.parquet")[0]
    want = D.detect_defaulters(card_batch, None).select(
        "window_start", "window_end", "customer_id", "card_points")
    assert _rows(card_side) == _rows(want)


def test_sources_collapse_redeliveries(spark, small_dir):
    card = S.card_source(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/card_msgs.parquet")
    assert card.count() == raw.select("msg_id").distinct().count()
    assert card.select("msg_id").distinct().count() == card.count()


def _card(cid, spent, cleared, limit=500):
    return json.dumps({"Customer_id": cid, "Relationship_no": "R_1", "Card_type": "Visa",
                       "Max_credit_limit": limit, "Total_Spent": spent, "Cash_withdrawn": 10,
                       "Cleared_amount": cleared, "Last_date": "31-01-2019"})


def _loan(cid, month, category="Personal_Loan"):
    return json.dumps({"Customer_id": cid, "Customer_category": "Student", "Load_id": "LN_1",
                       "Loan_category": category, "Due_date": f"20-{month:02d}-2019",
                       "Due_amount": 1000, "Payment_date": f"18-{month:02d}-2019"})


def _publish(spark, folder, messages):
    rows = [(uuid.uuid4().int >> 65, T0 + dt.timedelta(seconds=s), None, m) for s, m in messages]
    spark.createDataFrame(rows, MESSAGE_ENVELOPE).write.mode("append").parquet(folder)


def _wait_for(spark, table, rows, timeout=60):
    deadline = time.time() + timeout
    while time.time() < deadline:
        if spark.table(table).count() >= rows:
            return
        time.sleep(0.5)


def test_windows_close_only_when_both_sources_pass(spark, tmp_path):
    # Made-up messages; a heartbeat is a row that scores nothing.
    card_dir, loan_dir = str(tmp_path / "card"), str(tmp_path / "loan")
    table = f"report_{uuid.uuid4().hex[:8]}"
    _publish(spark, card_dir, [(1, _card("CT1", 500, 101)), (59, _card("CT1", 500, 101))])
    _publish(spark, loan_dir, [(2, _loan("CT1", 1)), (3, _loan("CT1", 2))])
    queries = S.detect_defaulters_stream_job(spark, card_dir, loan_dir, table, bounded=False,
                                             state_dir=str(tmp_path / "state"),
                                             trigger_interval="1 second")
    report = queries[0]
    try:
        report.processAllAvailable()
        assert spark.table(table).count() == 0
        _publish(spark, card_dir, [(200, _card("CT9", 100, 100))])
        report.processAllAvailable()
        time.sleep(3)
        assert spark.table(table).count() == 0
        _publish(spark, loan_dir, [(5, _loan("CT1", 3)), (200, _loan("CT9", 1, "Home_Loan"))])
        report.processAllAvailable()
        _wait_for(spark, table, 1)
        rows = [tuple(r) for r in spark.table(table).collect()]
        assert rows == [("CT1", " 6fraud_points", " 9 missed", "Yes")]
        _publish(spark, card_dir, [(7, _card("CT1", 500, 101))])
        report.processAllAvailable()
        time.sleep(3)
        assert [tuple(r) for r in spark.table(table).collect()] == rows
    finally:
        for q in queries:
            q.stop()


def test_bounded_restart_emits_nothing_twice(spark, tmp_path):
    # Made-up messages in two windows, the second published after the first run.
    card_dir, loan_dir = str(tmp_path / "card"), str(tmp_path / "loan")
    state = str(tmp_path / "state")
    table = f"report_{uuid.uuid4().hex[:8]}"
    _publish(spark, card_dir, [(10, _card("CT1", 500, 101))])
    _publish(spark, loan_dir, [(11, _loan("CT2", 6))])
    S.detect_defaulters_stream_job(spark, card_dir, loan_dir, table, state_dir=state)
    first = _rows(spark.table(table))
    assert first == Counter({("CT1", " 3fraud_points", "", "No"): 1,
                             ("CT2", "", " 11 missed", "No"): 1})
    S.detect_defaulters_stream_job(spark, card_dir, loan_dir, table, state_dir=state)
    assert _rows(spark.table(table)) == first
    # New data published later is judged in the next run; none of it is lost.
    now = dt.datetime.now(dt.timezone.utc)
    later = [(mid, now + dt.timedelta(seconds=1), None, _card("CT3", 500, 101))
             for mid in (101, 101)]
    spark.createDataFrame(later, MESSAGE_ENVELOPE).write.mode("append").parquet(card_dir)
    S.detect_defaulters_stream_job(spark, card_dir, loan_dir, table, state_dir=state,
                                   flush_time=now + dt.timedelta(minutes=5))
    after = _rows(spark.table(table))
    assert after == first + Counter({("CT3", " 3fraud_points", "", "No"): 1})


def test_later_days_survive_bounded_and_continuous_runs(spark, tmp_path):
    # Made-up messages of three past days, each published after the run before it.
    card_dir, loan_dir = str(tmp_path / "card"), str(tmp_path / "loan")
    table = f"report_{uuid.uuid4().hex[:8]}"
    for day, bounded in enumerate((True, True, False, True)):
        _publish(spark, card_dir, [(86400 * day + 10, _card(f"CT{day}", 500, 101))])
        _publish(spark, loan_dir, [(86400 * day + 11, _loan(f"CT{day}", 6))])
        queries = S.detect_defaulters_stream_job(spark, card_dir, loan_dir, table, bounded=bounded,
                                                 state_dir=str(tmp_path / "state"), trigger_interval="1 second")
        if not bounded:
            queries[0].processAllAvailable()
            for query in queries:
                query.stop()
    assert _rows(spark.table(table)) == Counter(
        {(f"CT{day}", " 3fraud_points", " 11 missed", "Yes"): 1 for day in range(4)})


def test_batch_and_stream_share_a_report_table(spark, tmp_path):
    # Made-up messages and report rows.
    from arrears.sources import sinks

    card_dir, loan_dir = str(tmp_path / "card"), str(tmp_path / "loan")
    table = f"report_{uuid.uuid4().hex[:8]}"
    for turn in range(2):
        batch = spark.createDataFrame([(f"B{turn}", "", "", "No")], sinks.REPORT_SCHEMA)
        sinks.append_report_table(batch, table)
        _publish(spark, card_dir, [(600 * turn, _card(f"S{turn}", 500, 101))])
        _publish(spark, loan_dir, [(600 * turn, _loan("CT1", 1, "Home_Loan"))])
        S.detect_defaulters_stream_job(spark, card_dir, loan_dir, table, state_dir=str(tmp_path / "state"))
    assert sorted(r.Customer_id for r in spark.table(table).collect()) == ["B0", "B1", "S0", "S1"]


def test_rows_for_closed_windows_are_dropped(spark, tmp_path):
    # Made-up messages: the second run brings a message for a window the first run closed.
    card_dir, loan_dir = str(tmp_path / "card"), str(tmp_path / "loan")
    state = str(tmp_path / "state")
    table = f"report_{uuid.uuid4().hex[:8]}"
    _publish(spark, card_dir, [(10, _card("CT1", 500, 101))])
    _publish(spark, loan_dir, [(12, _loan("CT5", 1, "Home_Loan"))])
    S.detect_defaulters_stream_job(spark, card_dir, loan_dir, table, state_dir=state)
    _publish(spark, card_dir, [(20, _card("CT1", 500, 101))])
    S.detect_defaulters_stream_job(spark, card_dir, loan_dir, table, state_dir=state)
    assert _rows(spark.table(table)) == Counter({("CT1", " 3fraud_points", "", "No"): 1})
    quarantine = spark.read.parquet(f"{state}/quarantine")
    assert quarantine.count() == 0


def test_quarantine_stream_keeps_rejects(spark, tmp_path):
    # Made-up broken messages.
    card_dir, loan_dir = str(tmp_path / "card"), str(tmp_path / "loan")
    state = str(tmp_path / "state")
    _publish(spark, card_dir, [(1, '{"Customer_id": "CT1"'), (2, _card("CT1", 500, 101))])
    _publish(spark, loan_dir, [(3, _loan("CT1", 1).replace("20-01-2019", "30-02-2019"))])
    S.detect_defaulters_stream_job(spark, card_dir, loan_dir, f"r_{uuid.uuid4().hex[:8]}",
                                   state_dir=state)
    reasons = Counter((r.source, r.reason) for r in
                      spark.read.parquet(f"{state}/quarantine").select("source", "reason").collect())
    assert reasons == Counter({("card", "not_json"): 1, ("loan", "bad_due_date"): 1})


def test_window_activity_counts(spark, small_dir):
    got = S.window_activity_stream(spark, small_dir)
    assert got.where(F.col("valid") > F.col("messages")).count() == 0
    assert got.where(F.col("customers") > F.col("valid")).count() == 0
    total = got.groupBy("source").agg(F.sum("messages").alias("m")).collect()
    raw = {s: spark.read.parquet(f"{small_dir}/{s}_msgs.parquet").select("msg_id").distinct().count()
           for s in ("card", "loan")}
    assert {r.source: r.m for r in total} == raw


def test_many_copies_of_one_message_count_once(spark, tmp_path):
    # Made-up feed: one card message redelivered 500 times, one loan message twice.
    card_dir, loan_dir = str(tmp_path / "card"), str(tmp_path / "loan")
    copies = [(7, T0 + dt.timedelta(seconds=5), None, _card("CT1", 500, 101))] * 500
    spark.createDataFrame(copies, MESSAGE_ENVELOPE).write.parquet(card_dir)
    loans = [(8, T0 + dt.timedelta(seconds=6), None, _loan("CT1", 4))] * 2
    spark.createDataFrame(loans, MESSAGE_ENVELOPE).write.parquet(loan_dir)
    table = f"report_{uuid.uuid4().hex[:8]}"
    S.detect_defaulters_stream_job(spark, card_dir, loan_dir, table,
                                   state_dir=str(tmp_path / "state"))
    assert [tuple(r) for r in spark.table(table).collect()] == [
        ("CT1", " 3fraud_points", " 11 missed", "Yes")]


def test_monitor_streams_keep_a_much_copied_message_once(spark, tmp_path):
    # Made-up feed folders: one card message delivered 400 times, two other messages.
    folder = str(tmp_path)
    rows = ([(7, T0 + dt.timedelta(seconds=5), None, _card("CT1", 500, 101))] * 400
            + [(8, T0 + dt.timedelta(seconds=70), None, _card("CT2", 500, 500))])
    spark.createDataFrame(rows, MESSAGE_ENVELOPE).write.parquet(f"{folder}/card_msgs.parquet")
    loans = [(9, T0 + dt.timedelta(seconds=6), None, _loan("CT1", 2))]
    spark.createDataFrame(loans, MESSAGE_ENVELOPE).write.parquet(f"{folder}/loan_msgs.parquet")
    assert sorted(r.msg_id for r in S.card_source(spark, folder).collect()) == [7, 8]
    points = [(r.customer_id, r.card_points) for r in S.card_points_stream(spark, folder).collect()]
    assert points == [("CT1", 3)]
    activity = Counter((r.source, r.messages, r.valid, r.customers)
                       for r in S.window_activity_stream(spark, folder).collect())
    assert activity == Counter({("card", 1, 1, 1): 2, ("loan", 1, 1, 1): 1})


def test_command_line_runs_the_detector_once(spark, small_dir, tmp_path):
    from arrears.__main__ import main

    table = f"report_{uuid.uuid4().hex[:8]}"
    main(["stream", "--card-feed", f"{small_dir}/card_msgs.parquet",
          "--loan-feed", f"{small_dir}/loan_msgs.parquet", "--report-table", table,
          "--state-dir", str(tmp_path / "state"), "--once"])
    batch = D.report_columns(FP.detect_defaulters_feeds_batch(spark, small_dir))
    assert _rows(spark.table(table)) == _rows(batch)
    landed_table = f"report_{uuid.uuid4().hex[:8]}"
    main(["batch", "--tables", small_dir, "--report-table", landed_table])
    assert spark.table(landed_table).count() > 0


def test_feed_source_stream_collapses_copies_when_windows_close(spark, tmp_path):
    # Made-up feed: three copies of one message, then a later message that
    # moves the watermark past the first window.
    from arrears.sources import feeds

    folder = str(tmp_path / "card")
    rows = [(5, T0 + dt.timedelta(seconds=5), None, _card("CT1", 500, 101))] * 3
    spark.createDataFrame(rows, MESSAGE_ENVELOPE).write.parquet(folder)
    stream = feeds.card_source(spark, folder, streaming=True)
    query = (stream.writeStream.format("memory").queryName(f"cards_{uuid.uuid4().hex[:8]}")
             .outputMode("append").start())
    try:
        query.processAllAvailable()
        assert spark.table(query.name).count() == 0
        later = [(6, T0 + dt.timedelta(seconds=130), None, _card("CT2", 500, 500))]
        spark.createDataFrame(later, MESSAGE_ENVELOPE).write.mode("append").parquet(folder)
        query.processAllAvailable()
        deadline = time.time() + 30
        while spark.table(query.name).count() == 0 and time.time() < deadline:
            time.sleep(0.5)
        got = [(r.msg_id, r.publish_time) for r in spark.table(query.name).collect()]
        assert got == [(5, (T0 + dt.timedelta(seconds=5)).replace(tzinfo=None))]
    finally:
        query.stop()


def test_documented_stream_equals_batch(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        card, loan = FP.feed_contributions(spark, f"{folder}/card_msgs.parquet", f"{folder}/loan_msgs.parquet",
                                           documented=True)
        batch = D.report_columns(D.detect_defaulters(card, loan, documented=True))
        assert _rows(S.detect_defaulters_documented_stream(spark, folder)) == _rows(batch)


def test_detector_takes_streams_of_any_source(spark, small_dir, tmp_path):
    table = f"report_{uuid.uuid4().hex[:8]}"
    streams = [spark.readStream.schema(MESSAGE_ENVELOPE).parquet(f"{small_dir}/{name}_msgs.parque[t]")
               for name in ("card", "loan")]
    S.detect_defaulters_stream_job(spark, *streams, table, state_dir=str(tmp_path / "state"),
                                   flush_time=dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert _rows(spark.table(table)) == _rows(D.report_columns(FP.detect_defaulters_feeds_batch(spark, small_dir)))


def test_late_messages_are_dropped(spark, tmp_path):
    # Made-up feeds of four messages each, in arrival order.
    seconds = {"card": [5, 130, 20, 125], "loan": [6, 140, 150, 30]}
    for name, times in seconds.items():
        rows = [(k, T0 + dt.timedelta(seconds=s), None, "{}") for k, s in enumerate(times)]
        spark.createDataFrame(rows, MESSAGE_ENVELOPE).coalesce(1).write.parquet(f"{tmp_path}/{name}_msgs.parquet")
    kept = sorted((r.source, r.msg_id) for r in FP.drop_late_rows(spark, str(tmp_path)).collect())
    # Both feeds have passed second 60 after two messages: those of seconds 20 and 30 are late.
    assert kept == [("card", 0), ("card", 1), ("card", 3), ("loan", 0), ("loan", 1), ("loan", 2)]


def test_every_late_message_is_dropped_in_a_long_feed(spark, tmp_path):
    # Made-up feeds: every third message is two minutes older than its place, and the first message comes again at the end.
    times = [10 * k - 120 * (k % 3 == 2) for k in range(300)]
    rows = [(k, T0 + dt.timedelta(seconds=s), None, "{}") for k, s in enumerate(times)]
    rows.append(rows[0])
    for name in ("card", "loan"):
        spark.createDataFrame(rows, MESSAGE_ENVELOPE).coalesce(1).write.parquet(f"{tmp_path}/{name}_msgs.parquet")
    kept = sorted((r.source, r.msg_id) for r in FP.drop_late_rows(spark, str(tmp_path)).collect())
    on_time = [k for k in range(300) if k % 3 != 2]
    assert kept == [(name, k) for name in ("card", "loan") for k in on_time]


def test_bounded_monitors_count_the_newest_messages(spark, tmp_path):
    """Messages of the current minute, and of one ahead of the clock, made up for the test."""
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    times = [now, now + dt.timedelta(minutes=3)]
    for name, data in (("card_msgs", _card("CT1", 500, 0)), ("loan_msgs", _loan("CT1", 1))):
        rows = [(k, at, None, data) for k, at in enumerate(times)]
        spark.createDataFrame(rows, MESSAGE_ENVELOPE).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {job.__name__: job(spark, str(tmp_path)).count() for job in (
        S.card_source, S.loan_source, S.assign_event_time, S.tumbling_window, S.align_streams,
        S.card_points_stream, S.loan_verdict_stream, S.window_activity_stream, S.approx_customers_per_window_stream)}
    assert found == {
        "card_source": 2, "loan_source": 2, "assign_event_time": 4, "tumbling_window": 4, "align_streams": 2,
        "card_points_stream": 2, "loan_verdict_stream": 2, "window_activity_stream": 4, "approx_customers_per_window_stream": 2}

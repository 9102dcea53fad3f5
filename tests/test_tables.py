"""Account-book jobs, approximate jobs, merges and appends: laws and tolerances."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arrears.operators import accounts as A
from arrears.operators import cards as C
from arrears.operators import report as RP
from arrears.plans import feeds as FP
from arrears.plans import landed
from arrears.sources import sinks
from arrears.sources import tables as T


def test_assign_ids_laws(spark, odd_dir):
    got = landed.assign_ids(spark, odd_dir).collect()
    ids = (T.card_accounts(spark, odd_dir).select("customer_id")
           .union(T.loan_accounts(spark, odd_dir).select("customer_id")).distinct())
    assert sorted(r.customer_id for r in got) == sorted(r.customer_id for r in ids.collect())
    assert len({r.new_id for r in got}) == len(got)
    assert all(r.new_id.startswith("CT") and r.new_id[2:].isdigit() and r.new_id[2] != "0"
               for r in got)
    again = {r.customer_id: r.new_id for r in landed.assign_ids(spark, odd_dir).collect()}
    assert again == {r.customer_id: r.new_id for r in got}


def test_assign_ids_separates_hash_collisions(spark):
    # Made-up ids, all forced into one hash value.
    df = spark.createDataFrame([(f"X{i}",) for i in range(50)], "customer_id string")
    ids = [r.new_id for r in A.assign_ids(df, id_hash=F.lit(10 ** 15 + 7)).collect()]
    assert len(set(ids)) == 50
    assert all(i.startswith("CT1000000000000007") for i in ids)


@pytest.mark.parametrize("n", [0, 1, 50, 324, 5000])
def test_sample_customers_laws(spark, medium_dir, n):
    pool = {r.customer_id for r in T.card_accounts(spark, medium_dir).select("customer_id").collect()}
    got = [r.customer_id for r in landed.sample_customers(spark, medium_dir, n=n, seed=7).collect()]
    assert len(got) == min(n, len(pool)) and len(set(got)) == len(got) and set(got) <= pool
    again = [r.customer_id for r in landed.sample_customers(spark, medium_dir, n=n, seed=7).collect()]
    assert sorted(again) == sorted(got)


def test_sample_customers_is_uniform(spark):
    # Made-up pool of 200 ids; each should be drawn about half the time with n = 100.
    ids = spark.createDataFrame([(f"CT{i}",) for i in range(200)], "customer_id string")
    counts = Counter()
    for seed in range(40):
        counts.update(r.customer_id for r in A.sample_customers(ids, 100, seed).collect())
    assert sum(counts.values()) == 40 * 100
    assert max(counts.values()) <= 35 and min(counts.values()) >= 5


def test_approx_distinct_defaulters_within_five_percent(spark, medium_dir):
    est = landed.approx_distinct_defaulters(spark, medium_dir).first()
    typed = landed.detect_defaulters_landed(spark, medium_dir)
    exact = typed.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when(F.col("card_points") > 0, F.col("customer_id"))).alias("card"),
        F.count_distinct(F.when(F.col("loan_verdict") > 0, F.col("customer_id"))).alias("loan"),
        F.count_distinct(F.when(F.col("is_both"), F.col("customer_id"))).alias("both")).first()
    for e, x in zip(est, exact):
        assert abs(e - x) <= 0.05 * x


def test_utilisation_quantiles_rank_tolerance(spark, medium_dir):
    got = {r.card_type: r for r in landed.approx_utilisation_quantiles(spark, medium_dir).collect()}
    stmts = T.card_stmts(spark, medium_dir)
    rows = (stmts.where(F.col("total_spent").isNotNull() & (F.col("max_credit_limit") > 0))
            .select(C.normalise_name(F.col("card_type")).alias("t"),
                    (F.col("total_spent") / F.col("max_credit_limit")).alias("u")).collect())
    by_type = {}
    for r in rows:
        by_type.setdefault(r.t, []).append(r.u)
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        assert got[t].row_count == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[t], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (t, q)


def test_append_report_table_appends_only(spark, small_dir):
    table = f"report_{uuid.uuid4().hex[:8]}"
    once = Counter(tuple(r) for r in landed.append_report_table(spark, small_dir, table).collect())
    twice = Counter(tuple(r) for r in landed.append_report_table(spark, small_dir, table).collect())
    assert twice == once + once
    assert [f.dataType.simpleString() for f in spark.table(table).schema] == ["string"] * 4
    assert spark.table(table).columns == sinks.REPORT_COLUMNS


def test_latest_statements_merge_is_idempotent(spark, odd_dir):
    table = f"latest_{uuid.uuid4().hex[:8]}"
    first = Counter(tuple(r) for r in landed.latest_statements(spark, odd_dir, table).collect())
    second = Counter(tuple(r) for r in landed.latest_statements(spark, odd_dir, table).collect())
    assert first == second


def test_latest_statements_newer_rows_replace_older(spark, odd_dir):
    stmts = T.card_stmts(spark, odd_dir)
    times = sorted(r.event_time for r in stmts.select("event_time").distinct().collect())
    middle = times[len(times) // 2]
    table = f"latest_{uuid.uuid4().hex[:8]}"
    for part in (stmts.where(F.col("event_time") < middle),
                 stmts.where(F.col("event_time") >= middle)):
        sinks.merge_partitions(spark, table, C.latest_statements(part), C.merge_latest,
                               "stmt_month")
    whole = C.latest_statements(stmts)
    merged = Counter(tuple(r) for r in spark.table(table).select(*whole.columns).collect())
    assert merged == Counter(tuple(r) for r in whole.collect())


def test_partition_merge_rewrites_only_touched_months(spark, odd_dir):
    stmts = T.card_stmts(spark, odd_dir)
    table = f"latest_{uuid.uuid4().hex[:8]}"
    sinks.merge_partitions(spark, table, C.latest_statements(stmts), C.merge_latest, "stmt_month")
    before = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    march = stmts.where(F.date_format("last_date", "yyyy-MM") == "2019-03")
    sinks.merge_partitions(spark, table, C.latest_statements(march), C.merge_latest, "stmt_month")
    files = {r.f.split("/stmt_month=")[1].split("/")[0]: r.f.split("/stmt_month=")[0]
             for r in spark.table(table).select(F.input_file_name().alias("f")).collect()}
    moved = {m for m, root in files.items() if root != files["2019-01"]}
    assert moved == {"2019-03"}
    assert {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()} == before


def test_status_merge_in_slices_equals_one_run(spark, small_dir):
    typed = landed.detect_defaulters_landed(spark, small_dir)
    starts = sorted(r.window_start for r in typed.select("window_start").distinct().collect())
    middle = starts[len(starts) // 2]
    slices = [typed.where(F.col("window_start") < middle), typed.where(F.col("window_start") >= middle)]
    whole = Counter(tuple(r) for r in RP.defaulter_status(typed).collect())
    history = Counter(tuple(r) for r in RP.status_history(typed).collect())
    for order in (slices, slices[::-1], [*slices, typed]):
        table = f"status_{uuid.uuid4().hex[:8]}"
        for part in order:
            status = landed.merge_status(spark, table, part)
        assert Counter(tuple(r) for r in status.collect()) == whole
        again = landed.merge_history(spark, table, slices[0])
        assert Counter(tuple(r) for r in again.collect()) == history


def test_late_message_report_matches_running_maximum(spark, odd_dir):
    import pyarrow.parquet as pq

    got = Counter((r.source, r.msg_id, r.high_water, round(r.lateness_seconds, 6))
                  for r in FP.late_message_report(spark, odd_dir).collect())
    want = Counter()
    for source in ("card", "loan"):
        t = pq.read_table(f"{odd_dir}/{source}_msgs.parquet", columns=["msg_id", "publish_time"])
        high = None
        for mid, pt in zip(t.column("msg_id").to_pylist(), t.column("publish_time").to_pylist()):
            micros = int(pt.timestamp() * 1_000_000)
            end = (micros // 60_000_000 + 1) * 60_000_000
            if high is not None and int(high.timestamp() * 1_000_000) >= end:
                want[(source, mid, high.replace(tzinfo=None),
                      round((high - pt).total_seconds(), 6))] += 1
            high = pt if high is None or pt > high else high
    assert got == want
    assert sum(want.values()) > 0


def test_late_message_report_blocks_agree(spark, odd_dir):
    from arrears.operators import delivery as DL

    msgs = DL.with_arrival_order(T.read_table(spark, odd_dir, "card_msgs"))
    small = Counter(tuple(r) for r in DL.late_message_report(msgs, "card", block_rows=97).collect())
    large = Counter(tuple(r) for r in DL.late_message_report(msgs, "card").collect())
    assert small == large


def test_detector_reports_rows_left_out(spark, odd_dir):
    from pyspark.sql import Observation

    obs = Observation("left_out")
    landed.detect_defaulters_landed(spark, odd_dir, observation=obs).count()
    counts = {r.table: r.rows for r in landed.invalid_landed_rows(spark, odd_dir).collect()}
    assert obs.get == {"invalid_card_rows": counts.get("card_stmts", 0),
                       "invalid_loan_rows": counts.get("loan_pays", 0)}
    assert counts["card_stmts"] > 0

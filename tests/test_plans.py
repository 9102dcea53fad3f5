"""Plan shape: shuffles, column pruning and no Python evaluation in the jobs."""

import datetime as dt
import inspect
import re
from collections import Counter

import pytest

from arrears.operators import loans as L
from arrears.plans import feeds, landed

BATCH_JOBS = [(name, fn) for mod in (landed, feeds)
              for name, fn in inspect.getmembers(mod, inspect.isfunction)
              if fn.__module__ == mod.__name__ and not name.startswith("_")
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
              and name not in {"latest_statements", "defaulter_status_merge",
                               "defaulter_report_landed", "append_report_table",
                               "quarantine_bad_messages", "decode_card_feed", "decode_loan_feed",
                               "publish_card_feed", "publish_loan_feed", "sample_customers"}]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", BATCH_JOBS, ids=[n for n, _ in BATCH_JOBS])
def test_no_python_evaluation(spark, small_dir, name, job):
    plan = _plan(job(spark, small_dir))
    assert not re.search(r"EvalPython|ArrowEvalPython|PythonUDF|MapInPandas", plan)


def test_detector_shuffles_once(spark, small_dir):
    plan = _plan(landed.detect_defaulters_landed(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def _scanned_columns(df) -> set[str]:
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    leaves = plan.collectLeaves()
    names = set()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan"):
            names.update(leaf.requiredSchema().fieldNames())
    return names


def test_detector_reads_only_the_columns_it_needs(spark, small_dir):
    read = _scanned_columns(landed.detect_defaulters_landed(spark, small_dir))
    assert read == {"customer_id", "max_credit_limit", "total_spent", "cleared_amount",
                    "event_time", "loan_category", "due_date"}


def test_feed_messages_are_parsed_once(spark, small_dir):
    # The detector needs only the typed reading: one parse per message, per feed.
    plan = _plan(feeds.detect_defaulters_feeds_batch(spark, small_dir))
    assert plan.count("from_json") == 2


def test_month_expansion_handles_large_repeats(spark):
    # Made-up payments: one month repeated far past one expansion block.
    t = dt.datetime(2024, 1, 1, 0, 0, 5)
    rows = ([("CT1", "S", "LN_1", "Personal_Loan", dt.date(2019, 3, 20), 1, None, t)] * 9000
            + [("CT1", "S", "LN_1", "Personal_Loan", dt.date(2019, 7, 20), 1, None, t)] * 2)
    pays = spark.createDataFrame(rows, "customer_id string, customer_category string, "
                                 "loan_id string, loan_category string, due_date date, "
                                 "due_amount long, payment_date date, event_time timestamp")
    got = Counter((r.due_month, r.gap) for r in L.inner_month_gaps(pays).collect())
    assert got == Counter({(3, None): 1, (3, -1): 8999, (7, 3): 1, (7, -1): 1})
    months = L.collect_due_months(pays).first().months
    assert months == [3] * 9000 + [7] * 2

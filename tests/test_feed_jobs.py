"""Feed jobs against brute-force Python computations over the same messages."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from arrears.plans import feeds as FP
from arrears.streaming import jobs as S
from brute import feed_rows, py_amount, py_card_reason, py_dmy, py_loan_reason, py_values


def _window(ts: dt.datetime, seconds: int = 60) -> dt.datetime:
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    start = micros - micros % (seconds * 1_000_000)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start)


def _messages(folder, source):
    """One (msg_id, publish_time, data) per message id: redelivered copies are identical."""
    out = {}
    for mid, pt, data in feed_rows(folder, f"{source}_msgs", ("msg_id", "publish_time", "data")):
        out[mid] = (pt, data)
    return out


def _personal(vals):
    from brute import WS as white

    return isinstance(vals[3], str) and vals[3].strip(white) == "Personal_Loan"


def _run(months):
    m = sorted(months)
    return max([m[0] - 1, 12 - m[-1]] + [b - a - 1 for a, b in zip(m, m[1:])] + [0])


def brute_feed_detector(folder):
    points, months = defaultdict(lambda: None), defaultdict(list)
    for pt, data in _messages(folder, "card").values():
        vals = py_values(data)
        if py_card_reason(vals) is None:
            limit, spent, cleared = (py_amount(vals[i]) for i in (3, 4, 6))
            short = 5 * cleared < 4 * spent
            p = int(short) + int(spent == limit and cleared < spent) + int(spent == limit and short)
            key = (_window(pt), vals[0])
            points[key] = (points[key] or 0) + p
    for pt, data in _messages(folder, "loan").values():
        vals = py_values(data)
        if py_loan_reason(vals) is None and _personal(vals):
            months[(_window(pt), vals[0])].append(py_dmy(vals[4]).month)
    rows = Counter()
    for key in set(points) | set(months):
        card, m = points.get(key), months.get(key, [])
        missed = 12 - len(m) if m else None
        run = _run(m) if m else None
        verdict = 0 if not m else missed if missed > 2 else run if run > 1 else 0
        if (card or 0) > 0 or verdict > 0:
            start, cid = key
            rows[(start, start + dt.timedelta(seconds=60), cid, card, missed, run, verdict,
                  (card or 0) > 0 and verdict > 0)] += 1
    return rows


def test_feed_detector_matches_brute_force(spark, odd_dir):
    got = Counter(tuple(r) for r in FP.detect_defaulters_feeds_batch(spark, odd_dir).collect())
    assert got == brute_feed_detector(odd_dir)


def test_bad_message_counts_match_brute_force(spark, odd_dir):
    got = {(r.source, r.reason): (r.messages, round(r.share, 12))
           for r in FP.bad_message_counts(spark, odd_dir).collect()}
    want = {}
    for source, rule in (("card", py_card_reason), ("loan", py_loan_reason)):
        reasons = Counter(rule(py_values(data)) or "ok"
                          for _, data in feed_rows(odd_dir, f"{source}_msgs"))
        total = sum(reasons.values())
        want.update({(source, r): (c, round(c / total, 12)) for r, c in reasons.items()})
    assert got == want


def test_tumbling_window_and_event_time(spark, small_dir):
    windows = Counter(tuple(r) for r in S.tumbling_window(spark, small_dir).collect())
    times = Counter(tuple(r) for r in S.assign_event_time(spark, small_dir).collect())
    want_windows, want_times = Counter(), Counter()
    for source in ("card", "loan"):
        for mid, (pt, _) in _messages(small_dir, source).items():
            start = _window(pt)
            want_windows[(source, mid, start, start + dt.timedelta(seconds=60))] += 1
            want_times[(source, mid, pt.replace(tzinfo=None))] += 1
    assert windows == want_windows
    assert times == want_times


def _activity(folder):
    rows = {}
    for source, rule in (("card", py_card_reason), ("loan", py_loan_reason)):
        per = defaultdict(lambda: [0, 0, set()])
        for pt, data in _messages(folder, source).values():
            g = per[_window(pt)]
            g[0] += 1
            vals = py_values(data)
            if rule(vals) is None:
                g[1] += 1
                g[2].add(vals[0])
        rows.update({(source, w): (m, v, len(c)) for w, (m, v, c) in per.items()})
    return rows


def test_window_activity_matches_brute_force(spark, small_dir):
    got = {(r.source, r.window_start): (r.messages, r.valid, r.customers)
           for r in S.window_activity_stream(spark, small_dir).collect()}
    assert got == _activity(small_dir)


def test_approx_customers_per_window_within_tolerance(spark, odd_dir):
    got = {r.window_start: r.customers
           for r in S.approx_customers_per_window_stream(spark, odd_dir).collect()}
    exact = {w: c for (source, w), (_, v, c) in _activity(odd_dir).items()
             if source == "card" and v > 0}
    assert set(got) == set(exact)
    assert all(abs(got[w] - exact[w]) <= 0.1 * exact[w] for w in exact)
    assert abs(sum(got.values()) - sum(exact.values())) <= 0.03 * sum(exact.values())


def test_align_streams_counts_usable_records(spark, small_dir):
    got = Counter(tuple(r) for r in S.align_streams(spark, small_dir).collect())
    counts = defaultdict(lambda: [0, 0])
    for i, (source, rule) in enumerate((("card", py_card_reason), ("loan", py_loan_reason))):
        for pt, data in _messages(small_dir, source).values():
            vals = py_values(data)
            if rule(vals) is None:
                counts[(_window(pt), vals[0])][i] += 1
    want = Counter({(w, w + dt.timedelta(seconds=60), cid, c, lo): 1
                    for (w, cid), (c, lo) in counts.items()})
    assert got == want


@pytest.mark.parametrize("source", ["card", "loan"])
def test_sources_keep_every_message_once(spark, small_dir, source):
    job = S.card_source if source == "card" else S.loan_source
    got = Counter(tuple(r) for r in job(spark, small_dir).collect())
    want = Counter((mid, data, pt.replace(tzinfo=None))
                   for mid, (pt, data) in _messages(small_dir, source).items())
    assert got == want

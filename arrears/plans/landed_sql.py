"""Reference SQL (DuckDB dialect) for the landed-table jobs of ``arrears.plans.landed``.

Each constant states, over views named after the tables, what the job of the
same name returns.  The statements are written independently of the Spark
formulation: the gap rule uses ``lag`` over sorted months instead of a month
mask, and the report uses a ``FULL JOIN`` of the two sides instead of one
fused aggregate.  Tests run them with DuckDB and compare results.
"""

# Unicode white space stripped from both ends of categories (RE2 class).
_WS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '\\A{_WS}+|{_WS}+\\z', '', 'g')"


def _window_start(col: str = "event_time") -> str:
    return f"to_timestamp((epoch_us({col}) // 60000000) * 60)"


_POINTS = """CASE WHEN max_credit_limit IS NULL OR total_spent IS NULL OR cleared_amount IS NULL
          THEN NULL ELSE
            CAST(CAST(cleared_amount AS HUGEINT) * 5 < CAST(total_spent AS HUGEINT) * 4 AS INT)
          + CAST(total_spent = max_credit_limit AND cleared_amount < total_spent AS INT)
          + CAST(total_spent = max_credit_limit
                 AND CAST(cleared_amount AS HUGEINT) * 5 < CAST(total_spent AS HUGEINT) * 4 AS INT)
          END"""

PERSONAL = f"{_strip('loan_category')} = 'Personal_Loan'"

# Personal-loan rows with a due date, with window and month.
_DUE_MONTHS = f"""
SELECT customer_id, loan_id, event_time, payment_date, due_date,
       {_window_start()} AS window_start,
       CAST(month(due_date) AS INT) AS due_month
FROM loan_pays
WHERE {PERSONAL} AND due_date IS NOT NULL"""

# Longest run of missing months per group, from sorted months with lag.
def _runs(rows: str, keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS n,
       greatest(0, max(greatest(edge_before, edge_after, coalesce(inner_gap, 0)))) AS run
FROM (
  SELECT {keys}, due_month,
         min(due_month) OVER g - 1 AS edge_before,
         12 - max(due_month) OVER g AS edge_after,
         due_month - lag(due_month) OVER (PARTITION BY {keys} ORDER BY due_month) - 1 AS inner_gap
  FROM ({rows}) r
  WINDOW g AS (PARTITION BY {keys})
) x
GROUP BY {keys}"""


def _verdict(missed: str, run: str, max_missed: int = 2) -> str:
    return (f"CAST(CASE WHEN {missed} > {max_missed} THEN {missed} "
            f"WHEN {run} > 1 THEN {run} ELSE 0 END AS INT)")


RULE_SHORT_PAYMENT = """
SELECT customer_id, relationship_no, last_date, event_time, total_spent, cleared_amount,
       CAST(cleared_amount AS HUGEINT) * 5 < CAST(total_spent AS HUGEINT) * 4 AS short_payment
FROM card_stmts"""

RULE_MAXED_UNPAID = """
SELECT customer_id, relationship_no, last_date, event_time, max_credit_limit, total_spent,
       cleared_amount,
       CASE WHEN max_credit_limit IS NULL OR total_spent IS NULL OR cleared_amount IS NULL
            THEN NULL ELSE total_spent = max_credit_limit AND cleared_amount < total_spent
       END AS maxed_unpaid
FROM card_stmts"""

RULE_MAXED_SHORT = """
SELECT customer_id, relationship_no, last_date, event_time, max_credit_limit, total_spent,
       cleared_amount,
       CASE WHEN max_credit_limit IS NULL OR total_spent IS NULL OR cleared_amount IS NULL
            THEN NULL ELSE total_spent = max_credit_limit
                 AND CAST(cleared_amount AS HUGEINT) * 5 < CAST(total_spent AS HUGEINT) * 4
       END AS maxed_short
FROM card_stmts"""

CARD_POINTS = f"""
SELECT customer_id, relationship_no, last_date, event_time, {_POINTS} AS points
FROM card_stmts"""

SUM_CARD_POINTS = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, customer_id,
       CAST(sum(points) AS BIGINT) AS card_points
FROM (SELECT customer_id, {_window_start()} AS window_start, {_POINTS} AS points
      FROM card_stmts) s
WHERE points IS NOT NULL
GROUP BY window_start, customer_id"""

CARD_DEFAULTERS = f"SELECT * FROM ({SUM_CARD_POINTS}) t WHERE card_points > 0"

CARD_LABEL = f"""
SELECT window_start, customer_id, ' ' || CAST(card_points AS VARCHAR) || 'fraud_points' AS label
FROM ({CARD_DEFAULTERS}) d"""

CARD_SCORE_MIX = f"""
SELECT points, count(*) AS statements,
       count(*) FILTER (WHERE total_spent = max_credit_limit) AS at_limit,
       count(*) FILTER (WHERE CAST(cleared_amount AS HUGEINT) * 5
                              = CAST(total_spent AS HUGEINT) * 4) AS exactly_eighty
FROM (SELECT *, {_POINTS} AS points FROM card_stmts) s
GROUP BY points"""

_CARD_TYPE = f"regexp_replace(lower({_strip('card_type')}), '[ _]+', '_', 'g')"

CARD_SCORES_BY_TYPE = f"""
SELECT {_CARD_TYPE} AS card_type, count(*) AS statements,
       count(*) FILTER (WHERE points IS NULL) AS invalid,
       count(*) FILTER (WHERE points > 0) AS scoring,
       CAST(sum(points) AS BIGINT) AS points
FROM (SELECT *, {_POINTS} AS points FROM card_stmts) s
GROUP BY 1"""

LATEST_STATEMENTS = """
SELECT relationship_no, stmt_month, customer_id, max_credit_limit, total_spent, cleared_amount,
       last_date, event_time
FROM (
  SELECT *, strftime(last_date, '%Y-%m') AS stmt_month,
         row_number() OVER (PARTITION BY relationship_no, strftime(last_date, '%Y-%m')
                            ORDER BY event_time DESC, cleared_amount DESC NULLS LAST,
                                     total_spent DESC NULLS LAST, customer_id DESC NULLS LAST,
                                     max_credit_limit DESC NULLS LAST) AS rn
  FROM card_stmts WHERE last_date IS NOT NULL
) s WHERE rn = 1"""

CARD_EXPOSURE_BY_CUSTOMER = f"""
SELECT customer_id, count(*) AS statements,
       CAST(sum(total_spent) AS BIGINT) AS spent,
       CAST(sum(cleared_amount) AS BIGINT) AS cleared,
       CAST(sum(CASE WHEN total_spent IS NOT NULL AND cleared_amount IS NOT NULL
                     THEN greatest(total_spent - cleared_amount, 0) END) AS BIGINT) AS outstanding,
       CAST(sum(CASE WHEN total_spent IS NOT NULL AND cleared_amount IS NOT NULL
                     THEN greatest(cleared_amount - total_spent, 0) END) AS BIGINT) AS overpaid
FROM ({LATEST_STATEMENTS}) l
GROUP BY customer_id"""

DUE_MONTH = """
SELECT loan_id, due_date, event_time, CAST(month(due_date) AS INT) AS due_month FROM loan_pays"""

FILTER_PERSONAL_LOANS = f"SELECT * FROM loan_pays WHERE {PERSONAL}"

LOAN_DUE_MONTHS = f"""
SELECT customer_id, loan_id, event_time, due_month FROM ({_DUE_MONTHS}) d"""

COLLECT_DUE_MONTHS = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, customer_id,
       list(due_month ORDER BY due_month) AS months
FROM ({_DUE_MONTHS}) d
GROUP BY window_start, customer_id"""

SORT_MONTHS = f"""
SELECT window_start, customer_id, list(due_month ORDER BY due_month) AS months
FROM ({_DUE_MONTHS}) d
GROUP BY window_start, customer_id"""

_WINDOW_RUNS = _runs(_DUE_MONTHS, "window_start, customer_id")

MISSED_PAYMENTS = f"""
SELECT window_start, customer_id, CAST(12 - count(*) AS INT) AS missed_payments
FROM ({_DUE_MONTHS}) d GROUP BY window_start, customer_id"""

LONGEST_MISSED_RUN = f"""
SELECT window_start, customer_id, CAST(run AS INT) AS longest_missed_run FROM ({_WINDOW_RUNS}) r"""

INNER_MONTH_GAPS = f"""
SELECT window_start, customer_id, due_month,
       CAST(due_month - lag(due_month) OVER (PARTITION BY window_start, customer_id
                                             ORDER BY due_month) - 1 AS INT) AS gap
FROM ({_DUE_MONTHS}) d"""

EDGE_MONTH_GAPS = f"""
SELECT window_start, customer_id, CAST(min(due_month) - 1 AS INT) AS months_before,
       CAST(12 - max(due_month) AS INT) AS months_after
FROM ({_DUE_MONTHS}) d GROUP BY window_start, customer_id"""

LOAN_VERDICT = f"""
SELECT window_start, customer_id, CAST(12 - n AS INT) AS missed_payments,
       CAST(run AS INT) AS longest_missed_run, {_verdict('12 - n', 'run')} AS verdict
FROM ({_WINDOW_RUNS}) r"""

LOAN_DEFAULTERS = f"""
SELECT window_start, customer_id, verdict, ' ' || CAST(verdict AS VARCHAR) || ' missed' AS label
FROM ({LOAN_VERDICT}) v WHERE verdict > 0"""

VERDICT_HISTOGRAM = f"""
SELECT verdict, count(*) AS groups,
       count(*) FILTER (WHERE missed_payments > 2) AS by_count,
       count(*) FILTER (WHERE missed_payments <= 2 AND verdict > 0) AS by_run
FROM ({LOAN_VERDICT}) v GROUP BY verdict"""

ON_TIME_PAYMENTS = f"""
SELECT customer_id, loan_id, event_time, due_month,
       coalesce(payment_date <= due_date, false) AS on_time,
       CAST(datediff('day', due_date, payment_date) AS INT) AS days_late
FROM ({_DUE_MONTHS}) d"""

_ON_TIME_ROWS = f"""
SELECT window_start, customer_id, due_month
FROM ({_DUE_MONTHS}) d WHERE coalesce(payment_date <= due_date, false)"""

_GROUPS = f"SELECT DISTINCT window_start, customer_id FROM ({_DUE_MONTHS}) d"

_ON_TIME_RUNS = _runs(_ON_TIME_ROWS, "window_start, customer_id")

_ON_TIME_JUDGED = f"""
SELECT g.window_start, g.customer_id,
       CAST(12 - coalesce(r.n, 0) AS INT) AS missed_payments,
       CAST(coalesce(r.run, 12) AS INT) AS longest_missed_run,
       coalesce(dn.distinct_n, 0) AS distinct_n
FROM ({_GROUPS}) g
LEFT JOIN ({_ON_TIME_RUNS}) r USING (window_start, customer_id)
LEFT JOIN (SELECT window_start, customer_id, count(DISTINCT due_month) AS distinct_n
           FROM ({_ON_TIME_ROWS}) o GROUP BY ALL) dn USING (window_start, customer_id)"""

ON_TIME_LOAN_VERDICT = f"""
SELECT window_start, customer_id, missed_payments, longest_missed_run,
       {_verdict('missed_payments', 'longest_missed_run')} AS verdict
FROM ({_ON_TIME_JUDGED}) j"""

DOCUMENTED_LOAN_VERDICT = f"""
SELECT window_start, customer_id, CAST(12 - d AS INT) AS missed_payments,
       CAST(run AS INT) AS longest_missed_run, {_verdict('12 - d', 'run', 3)} AS verdict
FROM ({_WINDOW_RUNS}) r
JOIN (SELECT window_start, customer_id, count(DISTINCT due_month) AS d
      FROM ({_DUE_MONTHS}) x GROUP BY ALL) dd USING (window_start, customer_id)"""

_LOAN_RUNS = _runs(_DUE_MONTHS, "loan_id")

LOAN_VERDICT_PER_LOAN = f"""
SELECT r.loan_id, c.customer_id, r.n AS row_count, CAST(12 - r.n AS INT) AS missed_payments,
       CAST(r.run AS INT) AS longest_missed_run, {_verdict('12 - r.n', 'r.run')} AS verdict
FROM ({_LOAN_RUNS}) r
JOIN (SELECT loan_id, any_value(customer_id) AS customer_id FROM ({_DUE_MONTHS}) x
      GROUP BY loan_id) c USING (loan_id)"""

LOAN_DEFAULT_RATE_BY_CATEGORY = f"""
SELECT category, count(*) AS loans, count(*) FILTER (WHERE verdict > 0) AS defaulted,
       count(*) FILTER (WHERE verdict > 0) / count(*) AS rate
FROM (
  SELECT v.loan_id, v.verdict, lower({_strip('c.customer_category')}) AS category
  FROM ({LOAN_VERDICT_PER_LOAN}) v
  LEFT JOIN (SELECT loan_id, max(customer_category) AS customer_category
             FROM loan_pays GROUP BY loan_id) c USING (loan_id)
) t
GROUP BY category"""

LATE_PAYMENT_SUMMARY = """
SELECT loan_id, count(*) AS payments,
       count(*) FILTER (WHERE payment_date > due_date) AS late,
       count(*) FILTER (WHERE payment_date IS NULL OR due_date IS NULL) AS undated,
       CAST(max(CASE WHEN payment_date > due_date
                     THEN datediff('day', due_date, payment_date) END) AS INT) AS max_days_late
FROM loan_pays GROUP BY loan_id"""

DUPLICATE_INSTALMENTS = """
SELECT t.loan_id, t.due_date, t.row_count, d.distinct_rows, t.payment_dates
FROM (SELECT loan_id, due_date, count(*) AS row_count,
             count(DISTINCT payment_date) AS payment_dates
      FROM loan_pays WHERE due_date IS NOT NULL
      GROUP BY loan_id, due_date HAVING count(*) >= 2) t
JOIN (SELECT loan_id, due_date, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM loan_pays WHERE due_date IS NOT NULL) x
      GROUP BY loan_id, due_date) d USING (loan_id, due_date)"""

STRIP_TEXT = f"""
SELECT raw, {_strip('raw')} AS stripped, {_strip('raw')} = 'Personal_Loan' AS is_personal
FROM (SELECT loan_category AS raw FROM loan_accounts
      UNION SELECT loan_category FROM loan_pays) c
WHERE raw IS NOT NULL"""

# -- the detector: card side and loan side joined in full ---------------------

_CARD_SIDE = f"""
SELECT window_start, customer_id, CAST(sum(points) AS BIGINT) AS card_points
FROM (SELECT customer_id, {_window_start()} AS window_start, {_POINTS} AS points
      FROM card_stmts) s
WHERE points IS NOT NULL GROUP BY ALL"""

_LOAN_SIDE = f"""
SELECT window_start, customer_id, CAST(12 - n AS INT) AS missed_payments,
       CAST(run AS INT) AS longest_missed_run, {_verdict('12 - n', 'run')} AS loan_verdict
FROM ({_WINDOW_RUNS}) r"""


def _detector(card_side: str, loan_side: str, keys: str, window: bool = True) -> str:
    end = ("window_start + INTERVAL 60 SECOND AS window_end, " if window else "")
    return f"""
SELECT {keys}, {end}customer_id, card_points, missed_payments, longest_missed_run,
       coalesce(loan_verdict, 0) AS loan_verdict,
       coalesce(card_points > 0, false) AND coalesce(loan_verdict, 0) > 0 AS is_both
FROM ({card_side}) c FULL JOIN ({loan_side}) l USING ({keys}{', customer_id' if window else ''})
WHERE coalesce(card_points, 0) > 0 OR coalesce(loan_verdict, 0) > 0"""


DETECT_DEFAULTERS_LANDED = _detector(_CARD_SIDE, _LOAN_SIDE, "window_start")

_DOCUMENTED_LOAN_SIDE = f"""
SELECT window_start, customer_id, CAST(12 - distinct_n AS INT) AS missed_payments,
       longest_missed_run,
       {_verdict('12 - distinct_n', 'longest_missed_run', 3)} AS loan_verdict
FROM ({_ON_TIME_JUDGED}) j"""

DOCUMENTED_DEFAULTERS = _detector(_CARD_SIDE, _DOCUMENTED_LOAN_SIDE, "window_start")

_CUSTOMER_DUE_MONTHS = f"""
SELECT customer_id, CAST(month(due_date) AS INT) AS due_month FROM loan_pays
WHERE {PERSONAL} AND due_date IS NOT NULL"""

_CUSTOMER_RUNS = _runs(_CUSTOMER_DUE_MONTHS, "customer_id")

INVALID_LANDED_ROWS = f"""
SELECT * FROM (
  SELECT 'card_stmts' AS "table", 'missing_amount' AS reason, count(*) AS rows
  FROM card_stmts WHERE max_credit_limit IS NULL OR total_spent IS NULL OR cleared_amount IS NULL
  UNION ALL
  SELECT 'loan_pays', 'missing_due_date', count(*)
  FROM loan_pays WHERE {PERSONAL} AND due_date IS NULL
) r WHERE rows > 0"""

DEFAULTERS_ALL_TIME = f"""
SELECT customer_id, card_points, missed_payments, longest_missed_run,
       coalesce(loan_verdict, 0) AS loan_verdict,
       coalesce(card_points > 0, false) AND coalesce(loan_verdict, 0) > 0 AS is_both
FROM (SELECT customer_id, CAST(sum({_POINTS}) AS BIGINT) AS card_points FROM card_stmts
      WHERE {_POINTS} IS NOT NULL GROUP BY customer_id) c
FULL JOIN (SELECT customer_id, CAST(12 - n AS INT) AS missed_payments,
                  CAST(run AS INT) AS longest_missed_run,
                  {_verdict('12 - n', 'run')} AS loan_verdict
           FROM ({_CUSTOMER_RUNS}) r) l USING (customer_id)
WHERE coalesce(card_points, 0) > 0 OR coalesce(loan_verdict, 0) > 0"""

DEFAULTER_REPORT_LANDED = f"""
SELECT customer_id AS Customer_id,
       CASE WHEN card_points > 0 THEN ' ' || CAST(card_points AS VARCHAR) || 'fraud_points'
            ELSE '' END AS Card_Defaulter_Fraud_points,
       CASE WHEN loan_verdict > 0 THEN ' ' || CAST(loan_verdict AS VARCHAR) || ' missed'
            ELSE '' END AS Personal_Loan_Defaulter_Consecutive_Missing,
       CASE WHEN is_both THEN 'Yes' ELSE 'No' END AS Both_Defaulters
FROM ({DETECT_DEFAULTERS_LANDED}) d"""

APPEND_REPORT_TABLE = DEFAULTER_REPORT_LANDED

REPORT_WINDOW_COUNTS = f"""
SELECT window_start,
       count(*) FILTER (WHERE card_points > 0 AND loan_verdict = 0) AS card_only,
       count(*) FILTER (WHERE loan_verdict > 0 AND coalesce(card_points, 0) = 0) AS loan_only,
       count(*) FILTER (WHERE is_both) AS both_kinds
FROM ({DETECT_DEFAULTERS_LANDED}) d GROUP BY window_start"""

DEFAULTER_STATUS_MERGE = f"""
SELECT customer_id, min(window_start) AS first_window, max(window_start) AS last_window,
       count(*) AS windows, count(*) FILTER (WHERE card_points > 0) AS card_windows,
       count(*) FILTER (WHERE loan_verdict > 0) AS loan_windows,
       count(*) FILTER (WHERE is_both) AS both_windows,
       arg_max(struct_pack(p := card_points, v := loan_verdict), window_start).p AS last_card_points,
       arg_max(struct_pack(p := card_points, v := loan_verdict), window_start).v AS last_loan_verdict
FROM ({DETECT_DEFAULTERS_LANDED}) d GROUP BY customer_id"""

CUSTOMER_STATUS_HISTORY = f"""
SELECT customer_id, row_number() OVER in_time AS flag_no, window_start,
       CAST(epoch(window_start) - epoch(lag(window_end) OVER in_time) AS BIGINT) AS gap_seconds,
       card_points, loan_verdict, is_both
FROM ({DETECT_DEFAULTERS_LANDED}) d
WINDOW in_time AS (PARTITION BY customer_id ORDER BY window_start)"""

CUSTOMER_WINDOW_LOAD = f"""
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, customer_id, window_start) AS INT) AS rank,
       window_start, customer_id, card_rows, loan_rows, row_count
FROM (
  SELECT window_start, customer_id, count(*) FILTER (WHERE side = 'card') AS card_rows,
         count(*) FILTER (WHERE side = 'loan') AS loan_rows, count(*) AS row_count
  FROM (SELECT customer_id, {_window_start()} AS window_start, 'card' AS side FROM card_stmts
        UNION ALL
        SELECT customer_id, {_window_start()}, 'loan' FROM loan_pays) r
  GROUP BY window_start, customer_id
) c
ORDER BY row_count DESC, customer_id, window_start
LIMIT 20"""

# -- the explicit join form ----------------------------------------------------

COMBINE_DEFAULTERS = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, customer_id,
       c.card_points, l.loan_verdict
FROM (SELECT * FROM ({_CARD_SIDE}) x WHERE card_points > 0) c
FULL JOIN (SELECT * FROM ({_LOAN_SIDE}) y WHERE loan_verdict > 0) l
USING (window_start, customer_id)"""

BOTH_FLAG = f"""
SELECT window_start, customer_id,
       CASE WHEN card_points IS NOT NULL AND loan_verdict IS NOT NULL THEN 'Yes' ELSE 'No' END
         AS both_defaulter
FROM ({COMBINE_DEFAULTERS}) c"""

LABEL_OR_EMPTY = f"""
SELECT window_start, customer_id,
       coalesce(' ' || CAST(card_points AS VARCHAR) || 'fraud_points', '') AS card_text,
       coalesce(' ' || CAST(loan_verdict AS VARCHAR) || ' missed', '') AS loan_text
FROM ({COMBINE_DEFAULTERS}) c"""

DEFAULTER_REPORT = f"""
SELECT window_start, customer_id AS Customer_id,
       coalesce(' ' || CAST(card_points AS VARCHAR) || 'fraud_points', '')
         AS Card_Defaulter_Fraud_points,
       coalesce(' ' || CAST(loan_verdict AS VARCHAR) || ' missed', '')
         AS Personal_Loan_Defaulter_Consecutive_Missing,
       CASE WHEN card_points IS NOT NULL AND loan_verdict IS NOT NULL THEN 'Yes' ELSE 'No' END
         AS Both_Defaulters
FROM ({COMBINE_DEFAULTERS}) c"""

SPLIT_KEY_VALUES = f"""
SELECT side, window_start, parts[1] AS line_key, parts[2:] AS rest
FROM (
  SELECT 'card' AS side, window_start,
         string_split(customer_id || ', ' || CAST(card_points AS VARCHAR) || 'fraud_points', ',')
           AS parts
  FROM ({_CARD_SIDE}) c WHERE card_points > 0
  UNION ALL
  SELECT 'loan', window_start,
         string_split(customer_id || ', ' || CAST(loan_verdict AS VARCHAR) || ' missed', ',')
  FROM ({_LOAN_SIDE}) l WHERE loan_verdict > 0
) s"""

# -- account books -----------------------------------------------------------

EXPAND_CARD_SCHEDULE = """
SELECT relationship_no, customer_id, card_type, max_credit_limit, CAST(m AS INT) AS month_no,
       last_day(make_date(2019, CAST(m AS INT), 1)) AS last_date
FROM card_accounts CROSS JOIN range(1, 13) AS months(m)"""

EXPAND_LOAN_SCHEDULE = """
SELECT loan_id, customer_id, loan_category, due_amount, CAST(m AS INT) AS month_no,
       make_date(2019, CAST(m AS INT), due_day) AS due_date
FROM loan_accounts CROSS JOIN range(1, 13) AS months(m)"""

MISSING_INSTALMENTS = f"""
SELECT s.loan_id, s.customer_id, s.loan_category, s.month_no, s.due_date
FROM ({EXPAND_LOAN_SCHEDULE}) s
WHERE NOT EXISTS (SELECT 1 FROM loan_pays p
                  WHERE p.loan_id = s.loan_id AND year(p.due_date) = 2019
                    AND month(p.due_date) = s.month_no)"""

MISSING_STATEMENTS = f"""
SELECT s.relationship_no, s.customer_id, s.month_no
FROM ({EXPAND_CARD_SCHEDULE}) s
WHERE NOT EXISTS (SELECT 1 FROM card_stmts c
                  WHERE c.relationship_no = s.relationship_no AND year(c.last_date) = 2019
                    AND month(c.last_date) = s.month_no)"""

# Every statement above, by the name of the job it states.
BY_JOB = {
    "rule_short_payment": RULE_SHORT_PAYMENT,
    "rule_maxed_unpaid": RULE_MAXED_UNPAID,
    "rule_maxed_short": RULE_MAXED_SHORT,
    "card_points": CARD_POINTS,
    "sum_card_points": SUM_CARD_POINTS,
    "card_defaulters": CARD_DEFAULTERS,
    "card_label": CARD_LABEL,
    "card_score_mix": CARD_SCORE_MIX,
    "card_scores_by_type": CARD_SCORES_BY_TYPE,
    "latest_statements": LATEST_STATEMENTS,
    "card_exposure_by_customer": CARD_EXPOSURE_BY_CUSTOMER,
    "due_month": DUE_MONTH,
    "filter_personal_loans": FILTER_PERSONAL_LOANS,
    "loan_due_months": LOAN_DUE_MONTHS,
    "collect_due_months": COLLECT_DUE_MONTHS,
    "sort_months": SORT_MONTHS,
    "missed_payments": MISSED_PAYMENTS,
    "longest_missed_run": LONGEST_MISSED_RUN,
    "inner_month_gaps": INNER_MONTH_GAPS,
    "edge_month_gaps": EDGE_MONTH_GAPS,
    "loan_verdict": LOAN_VERDICT,
    "loan_defaulters": LOAN_DEFAULTERS,
    "verdict_histogram": VERDICT_HISTOGRAM,
    "on_time_payments": ON_TIME_PAYMENTS,
    "on_time_loan_verdict": ON_TIME_LOAN_VERDICT,
    "documented_loan_verdict": DOCUMENTED_LOAN_VERDICT,
    "loan_verdict_per_loan": LOAN_VERDICT_PER_LOAN,
    "loan_default_rate_by_category": LOAN_DEFAULT_RATE_BY_CATEGORY,
    "late_payment_summary": LATE_PAYMENT_SUMMARY,
    "duplicate_instalments": DUPLICATE_INSTALMENTS,
    "strip_text": STRIP_TEXT,
    "detect_defaulters_landed": DETECT_DEFAULTERS_LANDED,
    "documented_defaulters": DOCUMENTED_DEFAULTERS,
    "invalid_landed_rows": INVALID_LANDED_ROWS,
    "defaulters_all_time": DEFAULTERS_ALL_TIME,
    "defaulter_report_landed": DEFAULTER_REPORT_LANDED,
    "append_report_table": APPEND_REPORT_TABLE,
    "report_window_counts": REPORT_WINDOW_COUNTS,
    "defaulter_status_merge": DEFAULTER_STATUS_MERGE,
    "customer_status_history": CUSTOMER_STATUS_HISTORY,
    "customer_window_load": CUSTOMER_WINDOW_LOAD,
    "combine_defaulters": COMBINE_DEFAULTERS,
    "both_flag": BOTH_FLAG,
    "label_or_empty": LABEL_OR_EMPTY,
    "defaulter_report": DEFAULTER_REPORT,
    "split_key_values": SPLIT_KEY_VALUES,
    "expand_card_schedule": EXPAND_CARD_SCHEDULE,
    "expand_loan_schedule": EXPAND_LOAN_SCHEDULE,
    "missing_instalments": MISSING_INSTALMENTS,
    "missing_statements": MISSING_STATEMENTS,
}

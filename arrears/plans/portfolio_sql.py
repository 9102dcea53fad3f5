"""Reference SQL (DuckDB dialect) for the jobs of ``arrears.plans.portfolio`` and ``arrears.plans.loads``.

The statements follow the definitions row by row, with joins on earlier months and
correlated subqueries, where the jobs use running totals, masks and summed changes.
"""

from arrears.plans.landed_sql import (DEFAULTERS_ALL_TIME, DETECT_DEFAULTERS_LANDED, LATEST_STATEMENTS, LOAN_VERDICT,
                                      MISSING_INSTALMENTS, PERSONAL)

_SHORT = "coalesce(CAST(cleared_amount AS HUGEINT) * 5 < CAST(total_spent AS HUGEINT) * 4, false)"
_OWED = "greatest(coalesce(total_spent - cleared_amount, 0), 0)"

CARD_DEBT_AGEING = f"""
WITH months AS (
  SELECT relationship_no, stmt_month, greatest(total_spent, 0) AS spend, cleared_amount
  FROM ({LATEST_STATEMENTS}) l WHERE total_spent IS NOT NULL AND cleared_amount IS NOT NULL
), rests AS (
  SELECT m.relationship_no, m.stmt_month,
         least(m.spend, greatest(0, (SELECT sum(e.spend) FROM months e
                                     WHERE e.relationship_no = m.relationship_no AND e.stmt_month <= m.stmt_month)
               - greatest(0, (SELECT sum(p.cleared_amount) FROM months p WHERE p.relationship_no = m.relationship_no)))) AS rest,
         greatest(0, date_diff('month', CAST(m.stmt_month || '-01' AS DATE), DATE '2019-12-01')) AS age
  FROM months m
)
SELECT r.relationship_no, any_value(a.customer_id) AS customer_id, CAST(sum(rest) AS BIGINT) AS owed,
       CAST(sum(CASE WHEN age = 0 THEN rest ELSE 0 END) AS BIGINT) AS age_0,
       CAST(sum(CASE WHEN age = 1 THEN rest ELSE 0 END) AS BIGINT) AS age_1,
       CAST(sum(CASE WHEN age = 2 THEN rest ELSE 0 END) AS BIGINT) AS age_2,
       CAST(sum(CASE WHEN age >= 3 THEN rest ELSE 0 END) AS BIGINT) AS age_3_up, min(stmt_month) AS oldest_month
FROM rests r LEFT JOIN card_accounts a USING (relationship_no)
WHERE rest > 0 GROUP BY r.relationship_no"""

CARD_STATE_AT_PAYMENT = f"""
WITH months AS (
  SELECT DISTINCT customer_id, strftime(payment_date, '%Y-%m') AS month FROM loan_pays WHERE payment_date IS NOT NULL
), last AS (
  SELECT m.customer_id, m.month, l.total_spent, l.cleared_amount,
         row_number() OVER (PARTITION BY m.customer_id, m.month, l.relationship_no ORDER BY l.stmt_month DESC) AS back
  FROM months m JOIN card_accounts a ON a.customer_id = m.customer_id
  JOIN ({LATEST_STATEMENTS}) l ON l.relationship_no = a.relationship_no AND l.stmt_month < m.month
), states AS (
  SELECT customer_id, month, count(*) AS cards, CAST(sum({_OWED}) AS BIGINT) AS card_owed,
         count(*) FILTER ({_SHORT}) AS short_cards
  FROM last WHERE back = 1 GROUP BY customer_id, month
)
SELECT p.customer_id, p.loan_id, p.due_date, p.payment_date,
       CASE WHEN p.payment_date IS NOT NULL THEN coalesce(s.cards, 0) END AS cards,
       CASE WHEN p.payment_date IS NOT NULL THEN coalesce(s.card_owed, 0) END AS card_owed,
       CASE WHEN p.payment_date IS NOT NULL THEN coalesce(s.short_cards, 0) END AS short_cards
FROM loan_pays p LEFT JOIN states s ON s.customer_id = p.customer_id AND s.month = strftime(p.payment_date, '%Y-%m')"""

WORSENING_CUSTOMERS = f"""
WITH short AS (
  SELECT customer_id, min(strftime(last_date, '%Y-%m')) AS short_month
  FROM card_stmts WHERE last_date IS NOT NULL AND {_SHORT} GROUP BY customer_id
), maxed AS (
  SELECT s.customer_id, any_value(short_month) AS short_month, min(strftime(c.last_date, '%Y-%m')) AS maxed_month
  FROM short s LEFT JOIN card_stmts c ON c.customer_id = s.customer_id AND c.total_spent = c.max_credit_limit
       AND c.cleared_amount < c.total_spent AND strftime(c.last_date, '%Y-%m') > s.short_month
  GROUP BY s.customer_id
), missed AS (
  SELECT x.customer_id, any_value(short_month) AS short_month, any_value(maxed_month) AS maxed_month,
         min(printf('2019-%02d', i.month_no)) AS missed_month
  FROM maxed x LEFT JOIN (SELECT * FROM ({MISSING_INSTALMENTS}) m WHERE {PERSONAL}) i
       ON i.customer_id = x.customer_id AND printf('2019-%02d', i.month_no) > x.maxed_month
  GROUP BY x.customer_id
)
SELECT customer_id, CASE WHEN missed_month IS NOT NULL THEN 3 WHEN maxed_month IS NOT NULL THEN 2 ELSE 1 END AS stage,
       short_month, maxed_month, missed_month FROM missed"""

COLLECTIONS_WORKLIST = f"""
WITH debts AS (
  SELECT a.customer_id, total_spent - cleared_amount AS card, 0 AS loan, 1 AS statement, 0 AS instalment, stmt_month AS month
  FROM ({LATEST_STATEMENTS}) l JOIN card_accounts a USING (relationship_no) WHERE total_spent > cleared_amount
  UNION ALL
  SELECT i.customer_id, 0, coalesce(a.due_amount, 0), 0, 1, printf('2019-%02d', month_no)
  FROM ({MISSING_INSTALMENTS}) i JOIN loan_accounts a USING (loan_id)
), owing AS (
  SELECT customer_id, CAST(sum(card) AS BIGINT) AS card_owed, CAST(sum(loan) AS BIGINT) AS loan_owed,
         CAST(sum(statement) AS BIGINT) AS unpaid_statements, CAST(sum(instalment) AS BIGINT) AS missed_instalments,
         min(month) AS oldest_month FROM debts GROUP BY customer_id
)
SELECT *, rank() OVER (ORDER BY card_owed + loan_owed DESC) AS priority FROM owing"""

LOAN_ROLL_RATES = """
WITH months AS (SELECT CAST(unnest(range(1, 13)) AS INT) AS month_no), unpaid AS (
  SELECT a.loan_id, m.month_no, CAST(count(*) FILTER (s.settled IS NULL OR s.settled > last_day(make_date(2019, m.month_no, 1))) AS INT) AS unpaid
  FROM loan_accounts a CROSS JOIN months m JOIN months d ON d.month_no <= m.month_no
  LEFT JOIN (SELECT loan_id, month(due_date) AS due, min(coalesce(payment_date, due_date)) AS settled
             FROM loan_pays WHERE year(due_date) = 2019 GROUP BY loan_id, month(due_date)) s
       ON s.loan_id = a.loan_id AND s.due = d.month_no
  GROUP BY a.loan_id, m.month_no
), steps AS (
  SELECT u.month_no, b.unpaid AS unpaid_before, u.unpaid AS unpaid_after, count(*) AS loans
  FROM unpaid u JOIN unpaid b ON b.loan_id = u.loan_id AND b.month_no = u.month_no - 1 GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY month_no, unpaid_before) AS share FROM steps"""

LOAN_ALARM_AUDIT = f"""
WITH pays AS (SELECT customer_id, loan_id, due_date FROM loan_pays WHERE {PERSONAL} AND due_date IS NOT NULL),
alarms AS (SELECT customer_id, count(*) AS windows, count(*) FILTER (verdict > 0) AS alarms FROM ({LOAN_VERDICT}) v GROUP BY customer_id),
unpaid AS (
  SELECT l.customer_id, l.loan_id, m.month_no, m.month_no IS NOT NULL
         AND lead(m.month_no) OVER (PARTITION BY l.customer_id, l.loan_id ORDER BY m.month_no) = m.month_no + 1 AS in_a_row
  FROM (SELECT DISTINCT customer_id, loan_id FROM pays) l
  LEFT JOIN (SELECT unnest(range(1, 13)) AS month_no) m
    ON NOT EXISTS (SELECT 1 FROM pays p WHERE p.customer_id = l.customer_id AND p.loan_id = l.loan_id
                   AND year(p.due_date) = 2019 AND month(p.due_date) = m.month_no)
), loans AS (
  SELECT customer_id, count(*) AS loans, count(*) FILTER (unpaid >= 3 OR in_a_row) AS defaulted_loans
  FROM (SELECT customer_id, loan_id, count(month_no) AS unpaid, coalesce(bool_or(in_a_row), false) AS in_a_row FROM unpaid GROUP BY ALL) u
  GROUP BY customer_id
)
SELECT *, CASE WHEN alarms > 0 AND defaulted_loans > 0 THEN 'confirmed' WHEN alarms > 0 THEN 'false_alarm'
               WHEN defaulted_loans > 0 THEN 'hidden' ELSE 'clear' END AS outcome
FROM alarms JOIN loans USING (customer_id)"""

_BOTH_LOADS = """
WITH card_stmts AS (SELECT * FROM {schema}card_stmts UNION ALL SELECT * FROM card_stmts_next),
     loan_pays AS (SELECT * FROM {schema}loan_pays UNION ALL SELECT * FROM loan_pays_next)"""

INCREMENTAL_ALL_TIME = f"{_BOTH_LOADS.format(schema='main.')}\n{DEFAULTERS_ALL_TIME}"

_MEASURES = ("card_points", "missed_payments", "longest_missed_run", "loan_verdict")

MERGE_CONFLICT_REPORT = f"""
WITH before AS ({DETECT_DEFAULTERS_LANDED}), after AS ({_BOTH_LOADS.format(schema='main.')}
{DETECT_DEFAULTERS_LANDED})
SELECT window_start, customer_id,
       CASE WHEN before.window_end IS NULL THEN 'add' WHEN after.window_end IS NULL THEN 'retract' ELSE 'replace' END AS change,
       {', '.join(f'before.{m} AS old_{m}, after.{m} AS new_{m}' for m in _MEASURES)}
FROM before FULL JOIN after USING (window_start, customer_id)
WHERE {' OR '.join(f'before.{m} IS DISTINCT FROM after.{m}' for m in _MEASURES)}"""

DEFAULT_EPISODES = f"""
WITH flagged AS (
  SELECT *, coalesce(window_start - lag(window_end) OVER w > INTERVAL 600 SECONDS, true) AS opens
  FROM ({DETECT_DEFAULTERS_LANDED}) d WINDOW w AS (PARTITION BY customer_id ORDER BY window_start)
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY window_start) AS episode FROM flagged
)
SELECT customer_id, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows,
       count(*) FILTER (loan_verdict > 0) AS loan_windows, CAST(coalesce(sum(card_points), 0) AS BIGINT) AS card_points,
       max(missed_payments) AS missed_payments
FROM numbered GROUP BY customer_id, episode"""

# Every statement above, by the name of the job it states.
BY_JOB = {
    "card_debt_ageing": CARD_DEBT_AGEING,
    "card_state_at_payment": CARD_STATE_AT_PAYMENT,
    "worsening_customers": WORSENING_CUSTOMERS,
    "collections_worklist": COLLECTIONS_WORKLIST,
    "loan_roll_rates": LOAN_ROLL_RATES,
    "loan_alarm_audit": LOAN_ALARM_AUDIT,
    "incremental_all_time": INCREMENTAL_ALL_TIME,
    "merge_conflict_report": MERGE_CONFLICT_REPORT,
    "default_episodes": DEFAULT_EPISODES,
}

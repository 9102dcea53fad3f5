"""Reference SQL (DuckDB dialect) for the streaming jobs whose result SQL can state.

Read as one micro-batch, nothing is late, so each job returns every message
once; these statements give that result over the raw feed tables.
"""

_WINDOW = "to_timestamp((epoch_us(publish_time) // 60000000) * 60)"

CARD_SOURCE = """
SELECT DISTINCT msg_id, data AS value, publish_time AS event_time FROM card_msgs"""

LOAN_SOURCE = """
SELECT DISTINCT msg_id, data AS value, publish_time AS event_time FROM loan_msgs"""

_BOTH = """
SELECT DISTINCT 'card' AS source, msg_id, publish_time FROM card_msgs
UNION ALL
SELECT DISTINCT 'loan' AS source, msg_id, publish_time FROM loan_msgs"""

ASSIGN_EVENT_TIME = f"""
SELECT source, msg_id, publish_time AS event_time FROM ({_BOTH}) m"""

TUMBLING_WINDOW = f"""
SELECT source, msg_id, {_WINDOW} AS window_start,
       {_WINDOW} + INTERVAL 60 SECOND AS window_end
FROM ({_BOTH}) m"""

# Every statement above, by the name of the job it states.
BY_JOB = {
    "card_source": CARD_SOURCE,
    "loan_source": LOAN_SOURCE,
    "assign_event_time": ASSIGN_EVENT_TIME,
    "tumbling_window": TUMBLING_WINDOW,
}

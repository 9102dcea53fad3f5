"""Reference SQL (DuckDB dialect) for the feed jobs of ``arrears.plans.feeds``.

Only jobs whose result plain SQL can state are here; decoding jobs are
checked against a brute-force decoder in the tests instead.
"""

REDELIVERY_REPORT = """
SELECT source, count(*) AS row_count, count(DISTINCT msg_id) AS messages,
       count(*) - count(DISTINCT msg_id) AS redelivered,
       count(DISTINCT data) AS payloads,
       (SELECT count(*) FROM (SELECT data FROM {table} GROUP BY data
                              HAVING count(DISTINCT msg_id) >= 2) r) AS retried_payloads
FROM (SELECT '{source}' AS source, * FROM {table}) m
GROUP BY source"""

PUBLISHER_RETRIES = """
SELECT '{source}' AS source, data, count(DISTINCT msg_id) AS copies,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish,
       arg_min(msg_id, (publish_time, msg_id)) AS first_msg_id
FROM {table} GROUP BY data HAVING count(DISTINCT msg_id) >= 2"""


def _both(template: str) -> str:
    return (template.format(source="card", table="card_msgs") + "\nUNION ALL\n"
            + template.format(source="loan", table="loan_msgs"))


BY_JOB = {
    "redelivery_report": _both(REDELIVERY_REPORT),
    "publisher_retries": _both(PUBLISHER_RETRIES),
}

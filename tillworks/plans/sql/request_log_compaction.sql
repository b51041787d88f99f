WITH logs (log_name, id, ts, logged_at) AS (
    SELECT 'order_requests', request_id, ts, logged_at FROM order_requests
    UNION ALL SELECT 'order_commands', command_id, ts, logged_at FROM order_commands
    UNION ALL SELECT 'account_requests', request_id, ts, logged_at FROM account_requests
    UNION ALL SELECT 'access_log', access_id, ts, logged_at FROM access_log
)
SELECT log_name, ts::DATE AS log_date, count(*) AS raw_rows, count(DISTINCT id) AS kept_rows,
    count(DISTINCT id) FILTER (logged_at > ts + INTERVAL 600 SECONDS) AS late_rows, max(logged_at) AS last_logged_at
FROM logs
GROUP BY ALL

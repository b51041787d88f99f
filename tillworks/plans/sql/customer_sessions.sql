WITH calls AS (
    SELECT DISTINCT access_id, lower(email) AS email, ts, route
    FROM access_log
    WHERE email IS NOT NULL AND token_role = 'customer'
), paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY email ORDER BY ts, access_id) + INTERVAL 1800 SECONDS AS after_pause
    FROM calls
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY email ORDER BY ts, access_id) AS visit FROM paused
)
SELECT email, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS calls,
    count(*) FILTER (route = '/search') AS searches, count(*) FILTER (route = '/order') AS order_calls,
    coalesce(max(ts) FILTER (route = '/order') > min(ts) FILTER (route = '/search'), false) AS converted
FROM numbered
GROUP BY email, visit

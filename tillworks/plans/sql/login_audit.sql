WITH logins AS (
    SELECT DISTINCT request_id, ts, email, credential,
        CASE
            WHEN coalesce(email, '') = '' THEN 'Field email is missing.'
            WHEN coalesce(credential, '') = '' THEN 'Field password is missing.'
            WHEN length(email) > 256 OR NOT regexp_full_match(email, '[\p{L}\p{N}_]+@[a-zA-Z_]+\.[a-zA-Z]{2,3}')
                THEN 'Invalid email.'
        END AS fault
    FROM account_requests
    WHERE kind = 'login'
)
SELECT l.request_id, coalesce(l.fault, CASE WHEN a.email IS NULL THEN 'Invalid credentials.' END) AS message,
    a.email, a.forename, a.surname, a.role_name,
    CASE WHEN a.email IS NOT NULL THEN l.ts + INTERVAL 1 HOUR END AS expires_at
FROM logins l
LEFT JOIN accounts a ON l.fault IS NULL AND lower(a.email) = lower(l.email) AND a.credential = l.credential
QUALIFY row_number() OVER (PARTITION BY l.request_id ORDER BY a.email) = 1

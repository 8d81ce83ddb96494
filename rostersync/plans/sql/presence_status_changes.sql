-- Answered presence checks (found / not found) whose status differs from the
-- same member's previous answered check, ordered by check time then log id.
WITH answered AS (
    SELECT member_id, log_id, checked_at, status
    FROM presence_log
    WHERE member_id IS NOT NULL
      AND status IN ('ENCONTRADO', 'NAO_ENCONTRADO')
), paired AS (
    SELECT member_id,
           LAG(log_id) OVER w AS previous_log_id,
           LAG(checked_at) OVER w AS previous_checked_at,
           LAG(status) OVER w AS previous_status,
           log_id, checked_at, status
    FROM answered
    WINDOW w AS (PARTITION BY member_id ORDER BY checked_at, log_id)
)
SELECT member_id, previous_log_id, previous_checked_at, previous_status, log_id, checked_at, status
FROM paired
WHERE previous_log_id IS NOT NULL AND previous_status <> status

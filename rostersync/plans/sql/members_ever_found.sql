SELECT member_id, count(*) AS found_checks, min(checked_at) AS first_found_at
FROM presence_log WHERE status = 'ENCONTRADO' GROUP BY member_id

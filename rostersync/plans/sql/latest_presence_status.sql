WITH r AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY checked_at DESC, log_id DESC) AS rn,
                  bool_or(status = 'ENCONTRADO') OVER (PARTITION BY member_id) AS ever_found,
                  count(*) OVER (PARTITION BY member_id) AS checks
           FROM presence_log WHERE member_id IS NOT NULL)
SELECT member_id, status, http_status, checked_at, log_id, ever_found, checks FROM r WHERE rn = 1

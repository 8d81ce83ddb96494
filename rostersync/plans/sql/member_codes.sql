SELECT member_id, CAST(CASE WHEN member_type = 'T' THEN 1
                 WHEN member_type = 'D' THEN CASE WHEN kinship = 'F' THEN 4 WHEN kinship IN ('E', 'J') THEN 3
                                                  WHEN kinship = 'H' THEN 6 WHEN kinship IN ('P', 'M') THEN 8 ELSE 10 END
                 ELSE 10 END AS INTEGER) AS role, CAST(CASE WHEN sex = 'M' THEN 1 ELSE 0 END AS INTEGER) AS sex_code
FROM plan_member

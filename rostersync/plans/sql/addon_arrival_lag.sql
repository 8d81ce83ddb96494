-- Dental add-on rows per month of arrival, counted by whole days from start to arrival.
WITH r AS (
    SELECT recorded_at, started_at,
           date_diff('day', CAST(started_at AS DATE), CAST(recorded_at AS DATE)) AS lag
    FROM member_addon
    WHERE product_id BETWEEN 301000101 AND 301000105
)
SELECT strftime(recorded_at, '%Y-%m') AS recorded_month,
       count(*) AS rows,
       count(*) FILTER (WHERE started_at IS NULL) AS no_start,
       count(*) FILTER (WHERE lag < 0) AS before_start,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 1) AS within_1_day,
       count(*) FILTER (WHERE lag BETWEEN 2 AND 7) AS within_7_days,
       count(*) FILTER (WHERE lag BETWEEN 8 AND 30) AS within_30_days,
       count(*) FILTER (WHERE lag BETWEEN 31 AND 90) AS within_90_days,
       count(*) FILTER (WHERE lag BETWEEN 91 AND 365) AS within_365_days,
       count(*) FILTER (WHERE lag >= 366) AS later,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM r
GROUP BY 1

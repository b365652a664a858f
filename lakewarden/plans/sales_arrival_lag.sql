-- Per UTC landing day: rows landed, rows with a readable sale date, rows landed two or more days late, lag statistics.
WITH dated AS (
    SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(sale_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE)
           END AS sale_day
    FROM raw_sales
), lagged AS (
    SELECT landing_day, date_diff('day', sale_day, landing_day) AS lag FROM dated
)
SELECT landing_day, count(*) AS num_rows, count(lag) AS num_dated,
       count(*) FILTER (WHERE lag >= 2) AS num_late, max(lag) AS max_lag_days, avg(lag) AS avg_lag_days
FROM lagged GROUP BY landing_day

-- Bronze stored by UTC landing day after loading every day and rerunning one: every landed row once.
SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS load_day FROM raw_sales

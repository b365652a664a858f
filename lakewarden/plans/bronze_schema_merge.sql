-- Two appended batches read back with the merged schema: load_day only on rows landed from 2026-02-15.
SELECT *, CASE WHEN landed_at >= TIMESTAMPTZ '2026-02-15 00:00:00+00'
               THEN CAST(landed_at AT TIME ZONE 'UTC' AS DATE) END AS load_day
FROM raw_sales

-- Daily quality score of landed sales and its change from the previous landing day.
WITH days AS (
    SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_day, *
    FROM raw_sales
), checks AS (
    SELECT landing_day,
           CASE WHEN count(*) FILTER (WHERE sales_id IS NULL OR customer_id IS NULL OR amount IS NULL) = 0 THEN 1 ELSE 0 END
         + CASE WHEN count(*) = count(DISTINCT sales_id) + CASE WHEN count(*) > count(sales_id) THEN 1 ELSE 0 END THEN 1 ELSE 0 END
         + CASE WHEN count(*) FILTER (WHERE amount IS NOT NULL AND (lower(CAST(amount AS VARCHAR)) = 'nan' OR amount < 0 OR amount > 1000000)) = 0 THEN 1 ELSE 0 END
           AS checks_passed
    FROM days GROUP BY landing_day
), scored AS (
    SELECT landing_day, checks_passed, round(100.0 * checks_passed / 3, 2) AS quality_score FROM checks
)
SELECT landing_day, checks_passed, quality_score,
       quality_score - lag(quality_score) OVER (ORDER BY landing_day) AS score_change
FROM scored

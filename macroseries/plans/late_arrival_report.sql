-- Per series: rows stored more than three days after their date, leaving
-- out the first bulk load of 2021-06-01.
WITH lagged AS (
    SELECT variable, CAST(CAST(ingested_at AS DATE) - fecha AS INTEGER) AS lag_days
    FROM observations
    WHERE variable IS NOT NULL AND fecha IS NOT NULL
      AND CAST(ingested_at AS DATE) <> DATE '2021-06-01'
)
SELECT variable, count(*) AS rows, count_if(lag_days > 3) AS late_rows, max(lag_days) AS max_lag_days
FROM lagged GROUP BY variable

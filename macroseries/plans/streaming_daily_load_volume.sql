-- Rows loaded per calendar day of load time and series name.
SELECT CAST(CAST(ingested_at AS DATE) AS TIMESTAMP) AS window_start,
       CAST(CAST(ingested_at AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       variable, count(*) AS rows
FROM observations
GROUP BY CAST(ingested_at AS DATE), variable

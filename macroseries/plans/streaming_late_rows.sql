-- Rows dated more than seven days before the newest date seen, at strictly
-- earlier load times, for their series and entity.
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY variable, entity ORDER BY ingested_at) AS load_rank
    FROM observations WHERE variable IS NOT NULL AND fecha IS NOT NULL
), marked AS (
    SELECT *, max(fecha) OVER (PARTITION BY variable, entity ORDER BY load_rank
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7 AS watermark
    FROM ranked
)
SELECT variable, entity, fecha, valor, ingested_at, watermark,
       CAST(watermark - fecha AS INTEGER) AS days_late
FROM marked WHERE fecha < watermark

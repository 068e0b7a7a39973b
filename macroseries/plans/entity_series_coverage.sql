-- Per catalog series and entity: distinct stored dates, those on the series'
-- publication calendar, and the calendar dates from the first to the last
-- stored date, counted by listing every day of that range.
WITH dates AS (
    SELECT DISTINCT variable, entity, fecha
    FROM observations
    WHERE fecha IS NOT NULL AND variable IN (SELECT variable FROM series_catalog)
), typed AS (
    SELECT *, CASE WHEN variable = 'tipo_cambio_mayorista' THEN 'daily'
                   WHEN variable = 'expectativas_inflacion_rem' THEN 'month_end'
                   ELSE 'business_day' END AS calendar
    FROM dates
), per AS (
    SELECT variable, entity, calendar, min(fecha) AS first_fecha, max(fecha) AS last_fecha,
           count(*) AS stored_dates,
           count_if(CASE calendar WHEN 'daily' THEN true
                                  WHEN 'month_end' THEN fecha = last_day(fecha)
                                  ELSE isodow(fecha) <= 5 END) AS on_calendar
    FROM typed
    GROUP BY variable, entity, calendar
), expected AS (
    SELECT *, len(list_filter(
                  generate_series(CAST(first_fecha AS TIMESTAMP), CAST(last_fecha AS TIMESTAMP),
                                  INTERVAL 1 DAY),
                  lambda d: CASE calendar WHEN 'daily' THEN true
                                     WHEN 'month_end' THEN CAST(d AS DATE) = last_day(CAST(d AS DATE))
                                     ELSE isodow(d) <= 5 END)) AS expected_dates
    FROM per
)
SELECT variable, entity, calendar, first_fecha, last_fecha, stored_dates, expected_dates,
       expected_dates - on_calendar AS missing_dates,
       stored_dates - on_calendar AS off_calendar_dates,
       round(on_calendar / NULLIF(expected_dates, 0) * 100 * 100) / 100 AS completeness_pct
FROM expected

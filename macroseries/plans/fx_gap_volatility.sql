-- Standard deviation and largest day-to-day move of the exchange-rate gap, per entity and month.
WITH pairs AS (
    SELECT b.entity, b.fecha, round((b.valor - o.valor) / NULLIF(o.valor, 0) * 100 * 100) / 100 AS gap
    FROM observations b JOIN observations o ON o.entity = b.entity AND o.fecha = b.fecha
    WHERE b.variable = 'dolar_blue' AND o.variable = 'tipo_cambio_minorista'
), daily AS (
    SELECT entity, fecha, max(gap) AS gap FROM pairs WHERE gap IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT *, abs(gap - lag(gap) OVER (PARTITION BY entity ORDER BY fecha)) AS move FROM daily
)
SELECT entity, date_trunc('month', fecha)::DATE AS month, count(*) AS gap_dates,
       round(stddev_samp(gap) * 100) / 100 AS stddev_gap, round(max(move) * 100) / 100 AS max_move
FROM moves GROUP BY ALL

-- The ten entities with the highest gap on their latest date with a gap.
WITH oficial AS (
    SELECT entity, fecha, valor AS o FROM observations
    WHERE variable = 'tipo_cambio_minorista' AND fecha IS NOT NULL
), blue AS (
    SELECT entity, fecha, valor AS b FROM observations
    WHERE variable = 'dolar_blue' AND fecha IS NOT NULL
), scaled AS (
    SELECT oficial.entity, oficial.fecha, round((b - o) / NULLIF(o, 0) * 100 * 100) AS k
    FROM oficial JOIN blue ON oficial.entity = blue.entity AND oficial.fecha = blue.fecha
), gaps AS (
    SELECT entity, fecha, CASE WHEN k = 0 THEN 0.0 ELSE k / 100 END AS brecha_pct
    FROM scaled WHERE k IS NOT NULL
)
, latest AS (
    SELECT entity, max(fecha) AS fecha FROM gaps GROUP BY entity
), best AS (
    SELECT gaps.entity, gaps.fecha, max(gaps.brecha_pct) AS brecha_pct
    FROM gaps JOIN latest ON gaps.entity = latest.entity AND gaps.fecha = latest.fecha
    GROUP BY gaps.entity, gaps.fecha
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY brecha_pct DESC, entity ASC) AS INTEGER) AS gap_rank,
           entity, fecha, brecha_pct
    FROM best
)
SELECT gap_rank, entity, fecha, brecha_pct FROM ranked WHERE gap_rank <= 10 ORDER BY gap_rank

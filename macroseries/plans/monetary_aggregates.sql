-- Monetary aggregates per entity and date: base and M2 on dates holding both,
-- the multiplier, and growth against the joined row 30 positions earlier.
WITH bm AS (
    SELECT entity, fecha, valor AS base_monetaria
    FROM observations WHERE variable = 'base_monetaria' AND fecha IS NOT NULL
), m2 AS (
    SELECT entity, fecha, valor AS m2
    FROM observations WHERE variable = 'm2' AND fecha IS NOT NULL
), joined AS (
    SELECT bm.entity, bm.fecha, bm.base_monetaria, m2.m2,
           lag(bm.base_monetaria, 30) OVER w AS prev_bm,
           lag(m2.m2, 30) OVER w AS prev_m2
    FROM bm JOIN m2 ON bm.entity = m2.entity AND bm.fecha = m2.fecha
    WINDOW w AS (PARTITION BY bm.entity
                 ORDER BY bm.fecha, bm.base_monetaria NULLS FIRST, m2.m2 NULLS FIRST)
), scaled AS (
    SELECT entity, fecha, base_monetaria, m2,
           round(m2 / NULLIF(base_monetaria, 0) * 100) AS k_mult,
           round((base_monetaria - prev_bm) / NULLIF(prev_bm, 0) * 100 * 100) AS k_bm,
           round((m2 - prev_m2) / NULLIF(prev_m2, 0) * 100 * 100) AS k_m2
    FROM joined
)
SELECT entity, fecha, base_monetaria, m2,
       CASE WHEN k_mult = 0 THEN 0.0 ELSE k_mult / 100 END AS multiplicador_monetario,
       CASE WHEN k_bm = 0 THEN 0.0 ELSE k_bm / 100 END AS var_bm_30d_pct,
       CASE WHEN k_m2 = 0 THEN 0.0 ELSE k_m2 / 100 END AS var_m2_30d_pct
FROM scaled
ORDER BY entity, fecha

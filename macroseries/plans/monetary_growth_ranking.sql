-- The ten entities whose M2 grew most against the paired row 30 positions
-- earlier, on their latest paired date; entities with repeated paired dates
-- are left out.
WITH m2 AS (
    SELECT entity, fecha, valor AS m2 FROM observations WHERE variable = 'm2' AND fecha IS NOT NULL
), bm AS (
    SELECT entity, fecha, valor AS bm FROM observations
    WHERE variable = 'base_monetaria' AND fecha IS NOT NULL
), pairs AS (
    SELECT m2.entity, m2.fecha, m2.m2, bm.bm,
           lag(m2.m2, 30) OVER (PARTITION BY m2.entity
                                ORDER BY m2.fecha, m2.m2 NULLS FIRST, bm.bm NULLS FIRST) AS prev
    FROM m2 JOIN bm ON m2.entity = bm.entity AND m2.fecha = bm.fecha
), per_entity AS (
    SELECT entity, count(*) AS n, count(DISTINCT fecha) AS d, max(fecha) AS last_fecha
    FROM pairs GROUP BY entity
), latest AS (
    SELECT pairs.entity, pairs.fecha, pairs.m2,
           round((pairs.m2 - pairs.prev) / NULLIF(pairs.prev, 0) * 100 * 100) AS k
    FROM pairs JOIN per_entity ON pairs.entity = per_entity.entity
                              AND pairs.fecha = per_entity.last_fecha
    WHERE per_entity.n = per_entity.d
), ranked AS (
    SELECT entity, fecha, m2, CASE WHEN k = 0 THEN 0.0 ELSE k / 100 END AS var_m2_30d_pct
    FROM latest WHERE k IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY var_m2_30d_pct DESC, entity ASC) AS INTEGER) AS growth_rank,
       entity, fecha, m2, var_m2_30d_pct
FROM ranked
QUALIFY growth_rank <= 10
ORDER BY growth_rank

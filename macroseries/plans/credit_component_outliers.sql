-- Loan component values at least five times both the previous and the next
-- stored value of the same component and entity, with whether the date's
-- credit residual (total minus the seven components) is negative.
WITH per_date AS (
    SELECT variable, entity, fecha, max(valor) AS valor
    FROM observations
    WHERE fecha IS NOT NULL AND variable IN (
        'prestamos_adelantos_cuenta', 'prestamos_documentos', 'prestamos_hipotecarios',
        'prestamos_prendarios', 'prestamos_personales', 'prestamos_tarjeta_credito',
        'prestamos_otros')
    GROUP BY variable, entity, fecha
), around AS (
    SELECT *, lag(valor) OVER w AS prev_valor, lead(valor) OVER w AS next_valor
    FROM per_date
    WINDOW w AS (PARTITION BY variable, entity ORDER BY fecha)
), spikes AS (
    SELECT * FROM around
    WHERE prev_valor > 0 AND next_valor > 0 AND valor >= 5 * greatest(prev_valor, next_valor)
), components AS (
    SELECT entity, fecha,
           max(CASE WHEN variable = 'prestamos_adelantos_cuenta' THEN valor END) AS a,
           max(CASE WHEN variable = 'prestamos_documentos' THEN valor END) AS b,
           max(CASE WHEN variable = 'prestamos_hipotecarios' THEN valor END) AS c,
           max(CASE WHEN variable = 'prestamos_prendarios' THEN valor END) AS d,
           max(CASE WHEN variable = 'prestamos_personales' THEN valor END) AS e,
           max(CASE WHEN variable = 'prestamos_tarjeta_credito' THEN valor END) AS f,
           max(CASE WHEN variable = 'prestamos_otros' THEN valor END) AS g
    FROM per_date
    GROUP BY entity, fecha
), negative AS (
    SELECT DISTINCT c.entity, c.fecha
    FROM components c
    JOIN observations t ON t.variable = 'prestamos_sector_privado'
                       AND t.entity = c.entity AND t.fecha = c.fecha
    WHERE t.valor - ((((((c.a + c.b) + c.c) + c.d) + c.e) + c.f) + c.g) < 0
)
SELECT s.variable, s.entity, s.fecha, s.valor, s.prev_valor, s.next_valor,
       round(s.valor / greatest(s.prev_valor, s.next_valor) * 100) / 100 AS jump,
       n.entity IS NOT NULL AS negative_residual
FROM spikes s LEFT JOIN negative n ON n.entity = s.entity AND n.fecha = s.fecha

-- Every usable paged body flattened into detail rows and reported count.
WITH usable AS (
    SELECT * FROM page_bodies WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.metadata'), 'NULL') <> 'NULL'
                 AND coalesce(json_type(body, '$.results'), 'NULL') <> 'NULL'
            ELSE false END
)
SELECT body_id, reported_count, CAST(fecha AS DATE) AS fecha, valor
FROM (
    SELECT body_id,
           CAST(json_extract(body, '$.metadata.resultset.count') AS BIGINT) AS reported_count,
           unnest(from_json(json_extract(body, '$.results[0].detalle'), '[{"fecha": "VARCHAR", "valor": "DOUBLE"}]'), recursive := true)
    FROM usable
)

-- Every page each request needs: offset 0, then steps of 1000 below the
-- count reported by the request's latest usable first page.
WITH first_page AS (
    SELECT * FROM page_bodies
    WHERE page_offset = 0 AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.metadata'), 'NULL') <> 'NULL'
                 AND coalesce(json_type(body, '$.results'), 'NULL') <> 'NULL'
            ELSE false END
    QUALIFY row_number() OVER (PARTITION BY run_id, series_id, entity, desde, hasta
                               ORDER BY fetched_at DESC, body_id DESC) = 1
)
SELECT run_id, series_id, entity, desde, hasta,
       CAST(unnest(range(0, greatest(CAST(json_extract(body, '$.metadata.resultset.count') AS BIGINT), 1),
                         1000)) AS INTEGER) AS page_offset,
       CAST(1000 AS INTEGER) AS page_limit
FROM first_page

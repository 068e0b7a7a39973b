-- For each stopped run: every page request it needs (offset 0 of every paged
-- catalog series for every entity, plus the further pages its latest usable
-- first pages report) that has no usable response in the run.
WITH runs AS (
    SELECT run_id, strftime(CAST(as_of AS DATE) - days, '%Y-%m-%d') AS desde,
           strftime(CAST(as_of AS DATE), '%Y-%m-%d') AS hasta
    FROM load_runs WHERE status = 'stopped'
), entities AS (
    SELECT entity FROM observations UNION SELECT entity FROM page_bodies
    UNION SELECT entity FROM quote_bodies
), ids AS (
    SELECT series_id FROM series_catalog WHERE series_id IS NOT NULL
), first_needed AS (
    SELECT r.run_id, i.series_id, e.entity, r.desde, r.hasta
    FROM runs r CROSS JOIN entities e CROSS JOIN ids i
), usable AS (
    SELECT * FROM page_bodies WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                 AND coalesce(json_type(body, '$.metadata'), 'NULL') <> 'NULL'
                 AND coalesce(json_type(body, '$.results'), 'NULL') <> 'NULL'
            ELSE false END
), first_pages AS (
    SELECT u.* FROM usable u
    JOIN first_needed n ON u.run_id = n.run_id AND u.series_id = n.series_id
        AND u.entity = n.entity AND u.desde = n.desde AND u.hasta = n.hasta
    WHERE u.page_offset = 0
    QUALIFY row_number() OVER (PARTITION BY u.run_id, u.series_id, u.entity, u.desde, u.hasta
                               ORDER BY u.fetched_at DESC, u.body_id DESC) = 1
), needed AS (
    SELECT run_id, series_id, entity, desde, hasta, 0 AS page_offset FROM first_needed
    UNION
    SELECT run_id, series_id, entity, desde, hasta,
           unnest(range(0, greatest(CAST(json_extract(body, '$.metadata.resultset.count') AS BIGINT), 1),
                        1000)) AS page_offset
    FROM first_pages
)
SELECT run_id, series_id, entity, desde, hasta, CAST(page_offset AS INTEGER) AS page_offset,
       CAST(1000 AS INTEGER) AS page_limit
FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM usable u
                  WHERE u.run_id = n.run_id AND u.series_id = n.series_id AND u.entity = n.entity
                    AND u.desde = n.desde AND u.hasta = n.hasta AND u.page_offset = n.page_offset)

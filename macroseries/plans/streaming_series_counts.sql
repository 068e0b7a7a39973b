-- Row count and latest load time per series name (NULL is a group).
SELECT variable, count(*) AS rows, max(ingested_at) AS last_ingested_at
FROM observations GROUP BY variable

-- Each run's request window as ISO text, and the quote cutoff instant.
SELECT run_id,
       strftime(CAST(as_of AS DATE) - days, '%Y-%m-%d') AS desde,
       strftime(CAST(as_of AS DATE), '%Y-%m-%d') AS hasta,
       as_of - to_days(days) AS quote_cutoff
FROM load_runs

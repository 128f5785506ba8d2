WITH chunks AS (
    SELECT (n + 1)::INT AS chunk_no, DATE '2016-03-22' + 365 * n::INT AS chunk_start,
           least(chunk_start + 364, DATE '2026-03-20') AS chunk_end
    FROM range(11) AS numbers(n)
), attempts AS (
    SELECT ticker, chunk_no, count(*) AS n
    FROM {{loadable_hourly}} JOIN chunks ON ts::DATE BETWEEN chunk_start AND chunk_end GROUP BY ALL
), inserts AS (
    SELECT ticker, chunk_no, count(*) AS n
    FROM {{unstored_hourly_bars}} JOIN chunks ON ts::DATE BETWEEN chunk_start AND chunk_end GROUP BY ALL
), grid AS (
    SELECT DISTINCT ticker, unnest(range(1, 12))::INT AS chunk_no FROM attempts
)
SELECT ticker, chunk_no, chunk_start, chunk_end,
       coalesce(attempts.n, 0) AS attempted, coalesce(inserts.n, 0) AS inserted,
       CASE WHEN attempted = 0 THEN 'empty' ELSE 'loaded' END AS status
FROM grid
JOIN chunks USING (chunk_no)
LEFT JOIN attempts USING (ticker, chunk_no)
LEFT JOIN inserts USING (ticker, chunk_no)

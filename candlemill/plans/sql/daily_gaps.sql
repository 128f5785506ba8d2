WITH bars AS (
    SELECT ticker, if(contains(ticker, '.'), string_split(ticker, '.')[-1], NULL) AS market,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS last_before, date AS first_after
    FROM {{clean_daily}}
), shared AS (
    SELECT market FROM bars WHERE market IS NOT NULL GROUP BY 1 HAVING count(DISTINCT ticker) > 1
), missed AS (
    SELECT ticker, last_before, first_after, 'market' AS calendar
    FROM bars JOIN (SELECT DISTINCT market, first_after AS traded FROM bars) USING (market)
    WHERE traded > last_before AND traded < first_after
    UNION ALL
    SELECT ticker, last_before, first_after, 'own_weekdays'
    FROM (
        SELECT *, dayofweek(last_before + unnest(range(1, first_after - last_before))::INT) AS weekday
        FROM bars ANTI JOIN shared USING (market)
    ) JOIN (SELECT DISTINCT ticker, dayofweek(first_after) AS weekday FROM bars) USING (ticker, weekday)
)
SELECT ticker, last_before, first_after, count(*)::INT AS missed_days, calendar FROM missed GROUP BY ALL

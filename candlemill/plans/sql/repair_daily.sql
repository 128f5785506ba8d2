WITH bars AS {{stored_and_fetched_daily}}
SELECT *
FROM bars
WHERE open + high + low + close + adj_close + volume IS NOT NULL
   OR ticker NOT IN (SELECT ticker FROM bars WHERE open IS NULL OR close IS NULL)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY landing_seq DESC NULLS LAST) = 1

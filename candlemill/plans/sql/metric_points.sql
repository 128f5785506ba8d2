-- The metric lines that are valid points.
SELECT line_seq, ticker, document ->> 'name' AS name, try_cast(document ->> 'timestamp' AS TIMESTAMP) AS ts,
       try_cast(document ->> 'value' AS DOUBLE) AS value,
       coalesce(try_cast(document -> 'tags' AS MAP(VARCHAR, VARCHAR)), map()) AS tags
FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS document FROM metric_lines)
WHERE json_type(document, '$.name') = 'VARCHAR'
  AND json_type(document, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND isfinite(value)
  AND ts IS NOT NULL

WITH parsed AS (
    SELECT *, [CASE WHEN isfinite(try_cast(field AS DOUBLE)) THEN field::DOUBLE END FOR field IN fields] AS numbers
    FROM {{quote_file_lines}}
    WHERE "interval" = '1d' OR len(missing) = 0
)
SELECT file_id, line_no, ticker, "interval",
       CASE "interval" WHEN '1d' THEN try_cast(time_text[1:10] AS TIMESTAMP) ELSE instant END AS ts,
       numbers[list_position(names, 'open')] AS open,
       numbers[list_position(names, 'high')] AS high,
       numbers[list_position(names, 'low')] AS low,
       numbers[list_position(names, 'close')] AS close,
       numbers[coalesce(list_position(names, 'adj close'), list_position(names, 'close'))] AS adj_close,
       try_cast(trunc(numbers[list_position(names, 'volume')]) AS BIGINT) AS volume
FROM parsed

-- The bar lines of all quote files, each with its file's header names after the time.
WITH lines AS (
    SELECT file_id, ticker, "interval",
           [lower(trim(name)) FOR name IN string_split(all_lines[1], ',')[2:]] AS names,
           generate_subscripts(all_lines, 1)::INT AS line_no, unnest(all_lines) AS line
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS all_lines FROM quote_files)
)
SELECT file_id, line_no, ticker, "interval", names, time_text, string_split(line, ',')[2:] AS fields,
       [name FOR name IN ['open', 'high', 'low', 'close', 'volume'] IF NOT list_contains(names, name)] AS missing,
       {{utc_instant}} AS instant
FROM (SELECT *, split_part(line, ',', 1) AS time_text FROM lines)
WHERE line_no > 1 AND instant IS NOT NULL

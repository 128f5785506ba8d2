WITH bars AS (
    SELECT file_id, count(*) AS n, coalesce(array_to_string(any_value(missing), ','), '') AS missing_columns
    FROM {{quote_file_lines}}
    GROUP BY file_id
)
SELECT file_id, ticker, "interval",
       CASE WHEN body IS NULL THEN 'failed' WHEN n IS NULL THEN 'empty' WHEN missing_columns = '' THEN 'ok'
            WHEN "interval" = '1d' THEN 'warning' ELSE 'rejected' END AS status,
       missing_columns, coalesce(n, 0) AS bar_lines
FROM quote_files LEFT JOIN bars USING (file_id)

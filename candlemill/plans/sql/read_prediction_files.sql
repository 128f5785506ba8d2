WITH lines AS (
    SELECT file_id, ticker, horizon, [trim(name) FOR name IN string_split(all_lines[1], ',')] AS names,
           generate_subscripts(all_lines, 1)::INT AS line_no, unnest(all_lines) AS line
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS all_lines FROM prediction_files)
), fields AS (
    SELECT *, trim(string_split(line, ',')[list_position(names, 'date')]) AS day_text,
           try_cast(string_split(line, ',')[list_position(names, 'pred')] AS DOUBLE) AS forecast,
           try_cast(string_split(line, ',')[list_position(names, 'actual')] AS DOUBLE) AS outcome
    FROM lines
    WHERE line_no > 1 AND line <> '' AND list_has_all(names, ['date', 'pred', 'actual'])
)
SELECT file_id, line_no, ticker, horizon,
       CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') THEN try_cast(day_text AS DATE) END AS date,
       CASE WHEN isfinite(forecast) THEN forecast END AS pred,
       CASE WHEN isfinite(outcome) THEN outcome END AS actual
FROM fields

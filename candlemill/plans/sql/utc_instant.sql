-- An expression: the UTC instant in the column time_text, or null if that is unreadable.
CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?')
     THEN try_cast(time_text[1:19] AS TIMESTAMP)
          - to_hours(coalesce(try_cast(time_text[20:22] AS INT), 0))
          - to_minutes(coalesce(try_cast(time_text[20:20] || time_text[24:25] AS INT), 0))
END

-- The column date_text as a UTC time, null if it is unreadable.
CASE
  WHEN regexp_matches(date_text, '^0000|^../../0000|[ T]24:|:60') THEN NULL
  WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_strptime(date_text, '%Y-%m-%d')
  WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
    THEN try_strptime(date_text, '%m/%d/%Y %H:%M:%S')
  WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?')
    THEN try_strptime(left(date_text, 19), '%Y-%m-%dT%H:%M:%S')
  WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]([01]\d|2[0-3]):[0-5]\d')
    THEN try_strptime(left(date_text, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(
      if(substr(date_text, 20, 1) = '-', -1, 1)
      * (60 * try_cast(substr(date_text, 21, 2) AS INT) + try_cast(right(date_text, 2) AS INT)))
END

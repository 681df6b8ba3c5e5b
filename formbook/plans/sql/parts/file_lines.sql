-- Every line of every export with its fields.
WITH split AS (
  SELECT file_id, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
  FROM log_files
), lines AS (
  SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split
)
SELECT *,
  NOT regexp_full_match(line || ',', '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*') AS open_quote,
  [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM lines

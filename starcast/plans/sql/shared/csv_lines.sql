-- The fields of each delivered CSV line; null where it misuses quotes.
SELECT line_id, file_name, kind,
       CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [
              if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
              FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
            ] END AS fields
FROM inbox_lines
WHERE kind IN ('ratings', 'requests')

-- uses: csv_lines
SELECT line_id,
       CASE WHEN fields IS NULL OR len(fields) < 3 THEN 'malformed'
            WHEN fields[1:3] = ['user_id', 'business_id', 'stars'] THEN 'header'
            WHEN fields[1] = '' OR fields[2] = '' THEN 'missing_id'
            WHEN NOT regexp_matches(fields[3], '^[0-9]') THEN 'bad_stars'
            ELSE 'ok' END AS status,
       if(status = 'ok', fields[1], NULL) AS user_id,
       if(status = 'ok', fields[2], NULL) AS business_id,
       if(status = 'ok', CAST(ascii(fields[3]) - ascii('0') AS DOUBLE), NULL) AS score
FROM csv_lines
WHERE kind = 'ratings'

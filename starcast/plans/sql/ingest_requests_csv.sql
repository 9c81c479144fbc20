-- uses: csv_lines
SELECT line_id,
       CASE WHEN fields IS NULL OR len(fields) < 2 THEN 'malformed'
            WHEN fields[1:2] = ['user_id', 'business_id'] THEN 'header'
            WHEN fields[1] = '' OR fields[2] = '' THEN 'missing_id'
            ELSE 'ok' END AS status,
       if(status = 'ok', fields[1], NULL) AS user_id,
       if(status = 'ok', fields[2], NULL) AS business_id,
       CASE WHEN status = 'ok' AND regexp_full_match(fields[3], ' *[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(trim(fields[3]) AS DOUBLE) END AS truth
FROM csv_lines
WHERE kind = 'requests'

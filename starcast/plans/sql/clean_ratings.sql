SELECT line_no, user_id, business_id, CAST(ascii(stars) - ascii('0') AS DOUBLE) AS score
FROM ratings
WHERE user_id <> '' AND business_id <> '' AND regexp_matches(stars, '^[0-9]')

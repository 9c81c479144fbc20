SELECT DISTINCT update_id, user_id, business_id,
       CAST(ascii(stars) - ascii('0') AS DOUBLE) AS score, rated_at, received_at
FROM rating_updates
WHERE user_id <> '' AND business_id <> '' AND rated_at IS NOT NULL
  AND regexp_matches(stars, '^[0-9]')

-- uses: both_sides
SELECT kind, entity_id,
       row_number() OVER (PARTITION BY kind ORDER BY entity_id) - 1 AS idx,
       bool_or(side = 'train') AS in_ratings,
       bool_or(side = 'request') AS in_requests
FROM (
  SELECT 'user' AS kind, user_id AS entity_id, side FROM both_sides
  UNION ALL
  SELECT 'business', business_id, side FROM both_sides
)
GROUP BY kind, entity_id

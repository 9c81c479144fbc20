SELECT line_no, user_id, business_id
FROM request_pairs
WHERE user_id <> '' AND business_id <> ''
  AND NOT (user_id = 'user_id' AND business_id = 'business_id')

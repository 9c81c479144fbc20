-- uses: counting_updates
SELECT user_id, business_id, score, update_id,
       count(*) OVER (PARTITION BY user_id, business_id) AS n_updates
FROM counting_updates
QUALIFY row_number() OVER (
  PARTITION BY user_id, business_id ORDER BY rated_at DESC, update_id DESC
) = 1

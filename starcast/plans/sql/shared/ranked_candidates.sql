-- uses: request_support_gate
-- Histories are joined first; joining weights first would explode on a popular business.
WITH rated AS MATERIALIZED (
  SELECT user_id, q.business_id, h.business_id AS neighbour_id, score
  FROM request_support_gate q JOIN clean_ratings h USING (user_id)
)
SELECT weighting, rated.user_id, business_id,
       CAST(row_number() OVER (
         PARTITION BY weighting, rated.user_id, business_id
         ORDER BY round(weight, 9) DESC, neighbour_id, score
       ) AS INT) AS neighbour_rank,
       neighbour_id, score, weight, support
FROM rated JOIN link_weights USING (business_id, neighbour_id)

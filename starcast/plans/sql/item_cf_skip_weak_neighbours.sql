-- uses: fallback_predictions, link_weights
WITH rated AS MATERIALIZED (
  SELECT q.line_no, q.business_id, h.business_id AS neighbour_id, score
  FROM clean_requests q JOIN latest_ratings h USING (user_id)
  WHERE h.business_id <> q.business_id
), chosen AS (
  SELECT line_no, score, weight
  FROM rated JOIN link_weights USING (business_id, neighbour_id)
  WHERE weighting = 'corated' AND support >= 10 AND weight > 1e-9
  QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY round(weight, 9) DESC, neighbour_id) <= 7
)
SELECT line_no, user_id, business_id,
       coalesce(sum(weight * score) / sum(weight), any_value(prediction)) AS prediction,
       CAST(count(weight) AS INT) AS n_neighbours
FROM fallback_predictions LEFT JOIN chosen USING (line_no)
GROUP BY line_no, user_id, business_id

-- uses: similar_businesses_top_k
SELECT user_id,
       CAST(row_number() OVER (
         PARTITION BY user_id
         ORDER BY round(prediction, 9) DESC, round(evidence, 9) DESC, business_id
       ) AS INT) AS recommendation_rank,
       business_id, prediction, evidence
FROM (
  SELECT user_id, neighbour_id AS business_id,
         sum(weight * score) / sum(weight) AS prediction, sum(weight) AS evidence
  FROM latest_ratings JOIN similar_businesses_top_k USING (business_id)
  GROUP BY user_id, neighbour_id
)
ANTI JOIN latest_ratings USING (user_id, business_id)
QUALIFY recommendation_rank <= 10

-- uses: link_weights
WITH RECURSIVE strong AS MATERIALIZED (
  SELECT business_id, neighbour_id
  FROM link_weights
  WHERE weighting = 'corated' AND support >= 10 AND round(weight, 9) >= 0.7
), reachable AS (
  SELECT business_id, business_id AS reached_id FROM business_rating_stats
  UNION
  SELECT r.business_id, s.neighbour_id
  FROM reachable r JOIN strong s ON s.business_id = r.reached_id
)
SELECT business_id, min(reached_id) AS component_id,
       count(*) OVER (PARTITION BY min(reached_id)) AS component_size
FROM reachable
GROUP BY business_id

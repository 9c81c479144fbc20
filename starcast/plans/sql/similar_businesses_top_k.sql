-- uses: link_weights
SELECT business_id,
       CAST(row_number() OVER (
         PARTITION BY business_id ORDER BY round(weight, 9) DESC, neighbour_id
       ) AS INT) AS neighbour_rank,
       neighbour_id, support, weight
FROM link_weights
WHERE weighting = 'corated' AND business_id <> neighbour_id AND support >= 10 AND weight > 1e-9
QUALIFY neighbour_rank <= 7

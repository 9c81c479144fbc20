-- uses: link_weights
SELECT business_id, neighbour_id, support, weight
FROM link_weights
WHERE weighting = 'all_ratings' AND business_id < neighbour_id

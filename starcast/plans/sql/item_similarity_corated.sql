-- uses: link_weights
SELECT business_id, neighbour_id, support, weight
FROM link_weights
WHERE weighting = 'corated' AND business_id < neighbour_id AND support >= 10

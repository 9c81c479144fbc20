-- uses: link_weights
SELECT business_id, neighbour_id, user_id, x AS business_score, y AS neighbour_score, weight
FROM link_weights
WHERE weighting = 'running' AND business_id < neighbour_id

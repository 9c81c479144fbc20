-- uses: ranked_candidates
SELECT user_id, business_id, neighbour_rank, neighbour_id, score, weight, support
FROM ranked_candidates JOIN request_support_gate USING (user_id, business_id)
WHERE weighting = 'corated' AND passed AND neighbour_rank <= 7

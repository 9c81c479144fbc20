-- uses: clean_ratings, id_dictionaries
SELECT line_no, u.idx AS user_idx, b.idx AS business_idx, score, user_id, business_id
FROM clean_ratings
JOIN id_dictionaries u ON u.kind = 'user' AND u.entity_id = user_id
JOIN id_dictionaries b ON b.kind = 'business' AND b.entity_id = business_id

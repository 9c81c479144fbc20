-- uses: clean_ratings
SELECT line_no, user_id, business_id, review_id, CAST(length(text) AS INT) AS review_length
FROM clean_ratings
LEFT JOIN (SELECT DISTINCT * FROM reviews) USING (user_id, business_id)

-- uses: latest_ratings, clean_requests
SELECT business_id, user_id, score
FROM latest_ratings SEMI JOIN clean_requests USING (business_id)

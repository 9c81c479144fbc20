-- uses: clean_requests, business_features, user_features
SELECT line_no, user_id, business_id,
       business_stars, business_review_count, business_is_open, user_average_stars,
       user_review_count, votes, elite_years, friend_marks, account_age, compliment_funny, checkin
FROM clean_requests
LEFT JOIN business_features USING (business_id)
LEFT JOIN user_features USING (user_id)

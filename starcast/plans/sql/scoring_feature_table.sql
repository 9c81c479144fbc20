-- uses: filled_features
SELECT line_no, user_id, business_id,
       business_stars, business_review_count, business_is_open, user_average_stars,
       user_review_count, votes, elite_years, friend_marks, account_age, compliment_funny, checkin
FROM filled_features
WHERE side = 'request'

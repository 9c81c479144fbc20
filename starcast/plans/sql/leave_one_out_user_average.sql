-- uses: filled_features
SELECT side, line_no, user_average_stars,
       (user_review_count * user_average_stars - business_stars) / nullif(user_review_count - 1, 0)
         AS adjusted_average
FROM filled_features

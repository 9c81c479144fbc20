-- uses: filled_features
SELECT line_no, score,
       if(score <= 2, business_stars * 0.8, business_stars) AS business_stars,
       if(score <= 2, user_average_stars * 0.8, user_average_stars) AS user_average_stars,
       score <= 2 AS scaled
FROM filled_features
WHERE side = 'train'

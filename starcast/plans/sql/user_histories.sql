-- uses: clean_ratings
SELECT user_id,
       list({'business_id': business_id, 'score': score} ORDER BY business_id, score) AS history,
       count(*) AS n_ratings,
       count(DISTINCT business_id) AS n_businesses
FROM clean_ratings
GROUP BY user_id

-- uses: clean_ratings
SELECT user_id, count(*) AS n_ratings, avg(score) AS mean_score, stddev_pop(score) AS std_score
FROM clean_ratings
GROUP BY user_id

-- uses: latest_ratings
SELECT business_id, count(*) AS n_raters, avg(score) AS mean_score, stddev_pop(score) AS std_score
FROM latest_ratings
GROUP BY business_id

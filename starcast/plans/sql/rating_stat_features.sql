-- uses: both_sides, user_rating_stats, business_rating_stats
SELECT side, line_no, user_id, business_id,
       coalesce(u.mean_score, avg(u.mean_score) OVER (PARTITION BY side)) AS user_mean,
       u.std_score AS user_std,
       coalesce(b.mean_score, avg(b.mean_score) OVER (PARTITION BY side)) AS business_mean
FROM both_sides
LEFT JOIN user_rating_stats u USING (user_id)
LEFT JOIN business_rating_stats b USING (business_id)

-- uses: clean_requests, user_rating_stats, business_rating_stats
SELECT line_no, user_id, business_id,
       CASE WHEN u.mean_score IS NULL THEN (SELECT avg(score) FROM clean_ratings)
            WHEN b.mean_score IS NULL THEN u.mean_score
            ELSE (u.mean_score + b.mean_score) / 2 END AS prediction,
       CASE WHEN u.mean_score IS NULL THEN 'global_mean'
            WHEN b.mean_score IS NULL THEN 'user_mean'
            ELSE 'midpoint' END AS basis
FROM clean_requests
LEFT JOIN user_rating_stats u USING (user_id)
LEFT JOIN business_rating_stats b USING (business_id)

-- uses: counting_updates, user_rating_stats, business_rating_stats
SELECT CAST(make_timestamp(epoch_us(rated_at)) AS DATE) AS rated_day,
       count(*) AS n_updates,
       sqrt(avg((prediction - score) ** 2)) AS rmse,
       count(*) FILTER (midpoint IS NULL) AS n_cold,
       count(*) FILTER (epoch_us(received_at) - epoch_us(rated_at) > 86400000000) AS n_late
FROM (
  SELECT rated_at, received_at, score, (u.mean_score + b.mean_score) / 2 AS midpoint,
         coalesce(midpoint, u.mean_score, (SELECT avg(score) FROM clean_ratings)) AS prediction
  FROM counting_updates
  LEFT JOIN user_rating_stats u USING (user_id)
  LEFT JOIN business_rating_stats b USING (business_id)
)
GROUP BY rated_day

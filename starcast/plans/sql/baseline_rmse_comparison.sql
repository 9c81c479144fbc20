-- uses: fallback_predictions, holdout_truth, business_features, user_features
WITH scored AS (
  SELECT truth, prediction, u.mean_score AS user_mean, b.mean_score AS business_mean,
         user_average_stars, business_stars, (SELECT avg(score) FROM clean_ratings) AS g
  FROM fallback_predictions
  JOIN holdout_truth USING (user_id, business_id)
  LEFT JOIN user_rating_stats u USING (user_id)
  LEFT JOIN business_rating_stats b USING (business_id)
  LEFT JOIN user_features USING (user_id)
  LEFT JOIN business_features USING (business_id)
)
SELECT unnest(['global_mean', 'user_mean', 'business_mean', 'fallback', 'profile_midpoint'])
         AS predictor,
       count(*) AS n_scored,
       sqrt(unnest([
         avg((g - truth) ** 2),
         avg((coalesce(user_mean, g) - truth) ** 2),
         avg((coalesce(business_mean, g) - truth) ** 2),
         avg((prediction - truth) ** 2),
         avg(((coalesce(user_average_stars, g) + coalesce(business_stars, g)) / 2 - truth) ** 2)
       ])) AS rmse
FROM scored

-- uses: cf_answers, holdout_truth
SELECT k, threshold AS min_support, count(*) AS n_scored,
       count(*) FILTER (branch = 'neighbours') AS n_neighbour_branch,
       sqrt(avg((prediction - truth) ** 2)) AS rmse
FROM cf_answers JOIN holdout_truth USING (user_id, business_id)
WHERE weighting = 'corated'
GROUP BY k, threshold

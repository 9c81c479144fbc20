-- uses: item_cf_job, holdout_truth
SELECT branch, count(line_no) AS n_requests, count(truth) AS n_scored,
       sqrt(avg((prediction - truth) ** 2)) AS rmse
FROM unnest(['cold_user', 'cold_item', 'low_support', 'zero_weight', 'neighbours', 'all']) b(branch)
LEFT JOIN (
  SELECT unnest([branch, 'all']) AS branch, line_no, prediction, truth
  FROM item_cf_job LEFT JOIN holdout_truth USING (user_id, business_id)
) USING (branch)
GROUP BY branch

-- uses: item_cf_job, holdout_truth
SELECT line_no, user_id, business_id, prediction, truth,
       if(abs(prediction - truth) > 1e-9, prediction - truth, 0) AS residual,
       residual * residual AS sq_error
FROM item_cf_job JOIN holdout_truth USING (user_id, business_id)

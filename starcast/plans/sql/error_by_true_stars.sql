-- uses: cf_prediction_errors
SELECT truth, count(*) AS n, avg(prediction) AS mean_prediction, sqrt(avg(sq_error)) AS rmse,
       count(*) FILTER (round(abs(residual), 9) < 1) AS n_within_one
FROM cf_prediction_errors
GROUP BY truth

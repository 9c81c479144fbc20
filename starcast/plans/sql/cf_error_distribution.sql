-- uses: cf_prediction_errors
SELECT measure, bucket, count(line_no) AS n
FROM (
  SELECT measure, unnest([0, 1, 2, 3, 4]) AS bucket FROM unnest(['squared', 'absolute']) m(measure)
)
LEFT JOIN (
  SELECT line_no, unnest(['squared', 'absolute']) AS measure,
         CAST(least(floor(round(unnest([sq_error, abs(residual)]), 9)), 4) AS INT) AS bucket
  FROM cf_prediction_errors
) USING (measure, bucket)
GROUP BY measure, bucket

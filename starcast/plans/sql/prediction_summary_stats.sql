-- uses: cf_prediction_errors
SELECT series, count(value) AS n, avg(value) AS mean_value,
       stddev_pop(value) AS std_pop, stddev_samp(value) AS std_samp,
       min(value) AS min_value, max(value) AS max_value
FROM unnest(['predicted', 'actual']) s(series)
LEFT JOIN (
  SELECT unnest(['predicted', 'actual']) AS series, unnest([prediction, truth]) AS value
  FROM cf_prediction_errors
) USING (series)
GROUP BY series

-- uses: item_cf_job, holdout_truth
WITH points AS (
  SELECT 'predicted' AS series, prediction AS v FROM item_cf_job
  UNION ALL
  SELECT 'actual', truth FROM holdout_truth
), bins AS (
  SELECT series, CAST(unnest(range(10)) AS INT) AS bin,
         min(v) - if(min(v) = max(v), 0.5, 0) AS a,
         max(v) + if(min(v) = max(v), 0.5, 0) AS b
  FROM points
  GROUP BY series
)
SELECT series, bin, a + bin * (b - a) / 10 AS lo, a + (bin + 1) * (b - a) / 10 AS hi,
       count(*) FILTER (least(floor(round(10 * (v - a) / (b - a), 9)), 9) = bin) AS n
FROM bins JOIN points USING (series)
GROUP BY series, bin, a, b

-- uses: clean_requests, merge_rating_updates
WITH rated AS (
  SELECT 1 AS run, user_id, business_id, score FROM latest_ratings
  UNION ALL
  SELECT 2, user_id, business_id, score FROM merge_rating_updates
), links AS (
  SELECT run, a.business_id, b.business_id AS neighbour_id, count(*) AS support,
         CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
               AND abs(corr(a.score, b.score)) > 1e-9
              THEN corr(a.score, b.score) ELSE 0 END AS weight
  FROM rated a JOIN rated b USING (run, user_id)
  GROUP BY run, a.business_id, b.business_id
), histories AS MATERIALIZED (
  SELECT run, user_id, q.business_id, rated.business_id AS neighbour_id, score
  FROM (SELECT DISTINCT user_id, business_id FROM clean_requests) q JOIN rated USING (user_id)
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY run, user_id, business_id ORDER BY round(weight, 9) DESC, neighbour_id
         ) <= 7 AS is_used
  FROM histories LEFT JOIN links USING (run, business_id, neighbour_id)
), estimates AS (
  SELECT run, user_id, business_id, avg(score) AS user_mean, min(coalesce(support, 0)) AS support,
         sum(weight * score) FILTER (is_used)
           / nullif(sum(abs(weight)) FILTER (is_used), 0) AS estimate
  FROM ranked
  GROUP BY run, user_id, business_id
), answers AS (
  SELECT run, line_no, user_id, business_id,
         CASE WHEN user_mean IS NULL THEN 'cold_user'
              WHEN business_mean IS NULL THEN 'cold_item'
              WHEN support < 10 THEN 'low_support'
              WHEN estimate IS NULL THEN 'zero_weight'
              ELSE 'neighbours' END AS branch,
         CASE WHEN branch = 'neighbours' THEN estimate
              ELSE coalesce((user_mean + business_mean) / 2, user_mean, global_mean)
              END AS prediction
  FROM (SELECT *, unnest([1, 2]) AS run FROM clean_requests)
  LEFT JOIN estimates USING (run, user_id, business_id)
  LEFT JOIN (
    SELECT run, business_id, avg(score) AS business_mean FROM rated GROUP BY run, business_id
  ) USING (run, business_id)
  LEFT JOIN (SELECT run, avg(score) AS global_mean FROM rated GROUP BY run) USING (run)
)
SELECT line_no, later.user_id, later.business_id,
       earlier.prediction AS old_prediction, earlier.branch AS old_branch,
       later.prediction, later.branch,
       earlier.branch <> later.branch
         OR (earlier.prediction IS NULL) <> (later.prediction IS NULL)
         OR coalesce(abs(earlier.prediction - later.prediction) > 1e-9, false) AS is_changed
FROM answers earlier JOIN answers later USING (line_no)
WHERE earlier.run = 1 AND later.run = 2

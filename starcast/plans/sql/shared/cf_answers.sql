-- uses: fallback_predictions, ranked_candidates
-- Every request under each weighting, number of neighbours k and support threshold.
WITH estimates AS (
  SELECT weighting, k, user_id, business_id,
         sum(weight * score) / nullif(sum(abs(weight)), 0) AS estimate
  FROM (SELECT *, unnest([3, 7, 15]) AS k FROM ranked_candidates)
  WHERE neighbour_rank <= k
  GROUP BY weighting, k, user_id, business_id
), by_weighting AS (
  SELECT *, unnest(['corated', 'all_ratings', 'running']) AS weighting
  FROM fallback_predictions JOIN request_support_gate USING (user_id, business_id)
), by_setting AS (
  SELECT *, unnest([1, 5, 10, 20]) AS threshold
  FROM (SELECT *, unnest([3, 7, 15]) AS k FROM by_weighting)
), branched AS (
  SELECT *,
         CASE WHEN basis = 'global_mean' THEN 'cold_user'
              WHEN basis = 'user_mean' THEN 'cold_item'
              WHEN min_support < threshold THEN 'low_support'
              WHEN estimate IS NULL THEN 'zero_weight'
              ELSE 'neighbours' END AS branch
  FROM by_setting LEFT JOIN estimates USING (weighting, k, user_id, business_id)
)
SELECT weighting, k, threshold, line_no, user_id, business_id,
       CASE WHEN branch <> 'neighbours' THEN prediction
            WHEN abs(estimate) > 1e-9 THEN estimate
            ELSE 0 END AS prediction,
       if(min_support >= threshold, min_support, 0) AS support,
       branch
FROM branched

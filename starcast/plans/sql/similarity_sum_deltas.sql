-- uses: merge_rating_updates
-- The sums over all common raters after the updates, less those before them.
WITH signed AS (
  SELECT sign, user_id, business_id, if(sign = 1, merged.score, stored.score) AS score,
         merged.score IS DISTINCT FROM stored.score AS is_changed
  FROM (SELECT *, unnest([1, -1]) AS sign FROM merge_rating_updates) merged
  LEFT JOIN latest_ratings stored USING (user_id, business_id)
  WHERE sign = 1 OR stored.score IS NOT NULL
)
SELECT a.business_id, b.business_id AS neighbour_id, CAST(sum(sign) AS BIGINT) AS support,
       sum(sign * a.score) AS sum_x, sum(sign * b.score) AS sum_y,
       sum(sign * a.score * a.score) AS sum_xx, sum(sign * b.score * b.score) AS sum_yy,
       sum(sign * a.score * b.score) AS sum_xy
FROM signed a JOIN signed b USING (sign, user_id)
WHERE a.business_id < b.business_id
GROUP BY a.business_id, b.business_id
HAVING bool_or(a.is_changed OR b.is_changed)

-- uses: common_raters, business_rating_stats
WITH moments AS (
  SELECT 'corated' AS weighting, business_id, neighbour_id, support,
         sum(dx * dy) AS xy, sum(dx * dx) AS xx, sum(dy * dy) AS yy
  FROM common_raters
  GROUP BY business_id, neighbour_id, support
  UNION ALL BY NAME
  SELECT 'all_ratings' AS weighting, c.business_id, neighbour_id, support,
         sum((x - a.mean_score) * (y - b.mean_score)) AS xy,
         sum((x - a.mean_score) ** 2) AS xx,
         sum((y - b.mean_score) ** 2) AS yy
  FROM common_raters c
  JOIN business_rating_stats a ON a.business_id = c.business_id
  JOIN business_rating_stats b ON b.business_id = neighbour_id
  GROUP BY c.business_id, neighbour_id, support
  UNION ALL BY NAME
  SELECT 'running' AS weighting, business_id, neighbour_id, support, user_id, x, y,
         sum(dx * dy) OVER so_far AS xy,
         sum(dx * dx) OVER so_far AS xx,
         sum(dy * dy) OVER so_far AS yy
  FROM common_raters
  WHERE support >= 10
  WINDOW so_far AS (PARTITION BY business_id, neighbour_id ORDER BY user_id)
)
SELECT * EXCLUDE (xy, xx, yy),
       CASE WHEN xx * yy > 0 AND abs(xy / sqrt(xx * yy)) > 1e-9
            THEN xy / sqrt(xx * yy) ELSE 0 END AS weight
FROM moments

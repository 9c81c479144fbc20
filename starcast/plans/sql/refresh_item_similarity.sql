-- uses: merge_rating_updates, item_similarity_corated
SELECT business_id, neighbour_id, rebuilt.support, rebuilt.weight,
       starting.support AS old_support, starting.weight AS old_weight
FROM (
  SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS support,
         CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
               AND abs(corr(a.score, b.score)) > 1e-9
              THEN corr(a.score, b.score) ELSE 0 END AS weight
  FROM merge_rating_updates a JOIN merge_rating_updates b USING (user_id)
  WHERE a.business_id < b.business_id
  GROUP BY a.business_id, b.business_id
  HAVING count(*) >= 10
) rebuilt
LEFT JOIN item_similarity_corated starting USING (business_id, neighbour_id)

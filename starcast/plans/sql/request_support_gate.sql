-- uses: clean_requests, link_weights
SELECT q.user_id, q.business_id,
       count(h.business_id) AS n_history,
       min(coalesce(support, 0)) AS min_support,
       count(h.business_id) FILTER (coalesce(support, 0) < 10) AS n_weak,
       n_history > 0 AND n_weak = 0 AS passed
FROM (SELECT DISTINCT user_id, business_id FROM clean_requests) q
LEFT JOIN latest_ratings h ON h.user_id = q.user_id
LEFT JOIN link_weights w
  ON weighting = 'corated' AND w.business_id = q.business_id AND neighbour_id = h.business_id
GROUP BY q.user_id, q.business_id

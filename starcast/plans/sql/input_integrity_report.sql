-- uses: both_sides
SELECT table_name, n_rows,
       count(line_no) AS n_kept,
       count(line_no) FILTER (occurrence > 1) AS n_repeats,
       count(line_no) FILTER (u.user_id IS NULL) AS n_no_user,
       count(line_no) FILTER (b.business_id IS NULL) AS n_no_business,
       count(line_no) FILTER (c.business_id IS NULL) AS n_no_checkins
FROM (
  SELECT 'ratings' AS table_name, 'train' AS side, count(*) AS n_rows FROM ratings
  UNION ALL
  SELECT 'request_pairs', 'request', count(*) FROM request_pairs
)
LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY side, user_id, business_id) AS occurrence
  FROM both_sides
) kept USING (side)
LEFT JOIN user_profiles u ON u.user_id = kept.user_id
LEFT JOIN businesses b ON b.business_id = kept.business_id
LEFT JOIN checkins c ON c.business_id = kept.business_id
GROUP BY table_name, n_rows

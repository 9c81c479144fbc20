-- uses: feature_values
WITH series AS (
  SELECT line_no, feature, filled
  FROM feature_values
  WHERE side = 'train' AND feature NOT IN ('votes', 'elite_entries', 'friend_entries')
  UNION ALL
  SELECT line_no, 'score', score FROM clean_ratings
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.filled) < max(a.filled) AND min(b.filled) < max(b.filled)
            THEN corr(a.filled, b.filled) END AS correlation
FROM series a JOIN series b USING (line_no)
GROUP BY a.feature, b.feature

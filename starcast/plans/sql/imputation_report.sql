-- uses: feature_values
SELECT side, feature, count(*) AS n_rows, count(*) - count(known) AS n_missing,
       any_value(fill_value) AS fill_value
FROM feature_values
WHERE feature NOT IN ('useful', 'elite_entries', 'friend_entries', 'fans')
GROUP BY side, feature

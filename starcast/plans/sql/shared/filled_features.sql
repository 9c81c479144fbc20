-- uses: feature_values
SELECT *
FROM (SELECT * EXCLUDE (known, fill_value) FROM feature_values)
PIVOT (any_value(filled) FOR feature IN (
  'business_stars', 'business_review_count', 'business_is_open', 'user_average_stars',
  'user_review_count', 'useful', 'votes', 'elite_entries', 'elite_years', 'friend_entries',
  'friend_marks', 'account_age', 'compliment_funny', 'fans', 'checkin'
))

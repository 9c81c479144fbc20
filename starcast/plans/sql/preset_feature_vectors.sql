-- uses: filled_features
SELECT unnest(['base', 'checkin', 'elite', 'friends', 'age', 'compliment', 'open', 'fans', 'final'])
         AS preset,
       line_no,
       unnest([
         early,
         early || [checkin],
         early || [elite_entries, checkin],
         early || [elite_entries, friend_entries, checkin],
         early || [elite_entries, friend_entries, account_age, checkin],
         early || [elite_entries, friend_entries, account_age, compliment_funny, checkin],
         late || [useful, elite_years, friend_marks, account_age, compliment_funny, checkin],
         late || [useful, elite_years, friend_marks, account_age, compliment_funny, fans, checkin],
         late || [votes, elite_years, friend_marks, account_age, compliment_funny, checkin]
       ]) AS features,
       score
FROM (
  SELECT *,
         [business_stars, business_review_count, user_average_stars, user_review_count, useful]
           AS early,
         [business_stars, business_review_count, business_is_open, user_average_stars,
          user_review_count] AS late
  FROM filled_features
  WHERE side = 'train'
)

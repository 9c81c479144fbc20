SELECT user_id,
       CASE WHEN NOT isnan(average_stars) THEN average_stars END AS user_average_stars,
       review_count AS user_review_count,
       useful,
       TRY(useful + funny + cool) AS votes,
       CAST(len(string_split(elite, '20')) - 1 AS INT) AS elite_years,
       CAST(len(string_split(elite, ',')) AS INT) AS elite_entries,
       CAST(len(string_split(friends, '20')) AS INT) AS friend_marks,
       CAST(len(string_split(friends, ',')) AS INT) AS friend_entries,
       CASE WHEN regexp_full_match(member_since, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND member_since NOT LIKE '0000%'
            THEN (DATE '2022-01-01' - TRY_CAST(member_since AS DATE)) / 365.25 END AS account_age,
       compliment_funny,
       fans
FROM user_profiles

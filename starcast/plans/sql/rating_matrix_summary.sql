-- uses: latest_ratings, id_dictionaries
SELECT (SELECT count(*) FROM clean_ratings) AS n_ratings,
       (SELECT count(*) FROM latest_ratings) AS n_pairs,
       (SELECT count(*) FROM clean_requests) AS n_requests,
       (SELECT avg(score) FROM clean_ratings) AS global_mean,
       count(*) FILTER (kind = 'user') AS n_users,
       count(*) FILTER (kind = 'business') AS n_businesses,
       count(*) FILTER (kind = 'user' AND NOT in_ratings) AS n_cold_users,
       count(*) FILTER (kind = 'business' AND NOT in_ratings) AS n_cold_businesses
FROM id_dictionaries

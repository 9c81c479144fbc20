SELECT user_id, business_id,
       arg_max(TRY_CAST(trim(stars) AS DOUBLE), line_no) AS truth,
       count(*) AS n_rows
FROM holdout_ratings
WHERE user_id <> '' AND business_id <> '' AND regexp_full_match(stars, ' *[0-9]+(\.[0-9]+)? *')
GROUP BY user_id, business_id

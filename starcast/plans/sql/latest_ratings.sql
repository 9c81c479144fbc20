-- uses: clean_ratings
SELECT business_id, user_id,
       arg_max(score, line_no) AS score, max(line_no) AS line_no, count(*) AS n_ratings
FROM clean_ratings
GROUP BY business_id, user_id

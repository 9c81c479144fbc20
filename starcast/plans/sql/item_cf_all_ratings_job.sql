-- uses: cf_answers
SELECT line_no, user_id, business_id, prediction, support, branch
FROM cf_answers
WHERE weighting = 'all_ratings' AND k = 7 AND threshold = 1

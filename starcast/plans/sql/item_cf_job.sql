-- uses: cf_answers
SELECT line_no, user_id, business_id, prediction, support, branch
FROM cf_answers
WHERE weighting = 'corated' AND k = 7 AND threshold = 10

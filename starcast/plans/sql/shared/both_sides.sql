-- uses: clean_ratings, clean_requests
SELECT 'train' AS side, * FROM clean_ratings
UNION ALL BY NAME
SELECT 'request' AS side, * FROM clean_requests

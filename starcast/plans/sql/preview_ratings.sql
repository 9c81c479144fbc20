-- uses: clean_ratings
SELECT * FROM clean_ratings ORDER BY line_no LIMIT 5

-- uses: both_sides
SELECT 'user' AS kind, user_id AS entity_id, review_count
FROM user_profiles SEMI JOIN both_sides USING (user_id)
UNION ALL
SELECT 'business', business_id, review_count
FROM businesses SEMI JOIN both_sides USING (business_id)
UNION ALL
SELECT 'checkin', business_id, NULL
FROM checkins SEMI JOIN both_sides USING (business_id)

SELECT business_id,
       coalesce(n_tips, 0) AS n_tips,
       coalesce(n_tip_users, 0) AS n_tip_users,
       CAST(coalesce(tip_likes, 0) AS BIGINT) AS tip_likes,
       mean_tip_length,
       coalesce(n_photos, 0) AS n_photos
FROM businesses
LEFT JOIN (
  SELECT business_id, count(*) AS n_tips, count(DISTINCT user_id) AS n_tip_users,
         sum(likes) AS tip_likes, avg(length(text)) AS mean_tip_length
  FROM (SELECT DISTINCT * FROM tips)
  GROUP BY business_id
) USING (business_id)
LEFT JOIN (
  SELECT business_id, count(*) AS n_photos FROM photos GROUP BY business_id
) USING (business_id)

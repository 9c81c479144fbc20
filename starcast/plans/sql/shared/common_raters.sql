-- uses: latest_ratings
SELECT a.business_id, b.business_id AS neighbour_id, user_id, a.score AS x, b.score AS y,
       a.score - avg(a.score) OVER link AS dx,
       b.score - avg(b.score) OVER link AS dy,
       count(*) OVER link AS support
FROM latest_ratings a JOIN latest_ratings b USING (user_id)
WINDOW link AS (PARTITION BY a.business_id, b.business_id)

-- uses: latest_ratings, stream_latest_ratings
SELECT user_id, business_id, coalesce(winner.score, stored.score) AS score, update_id,
       CASE WHEN stored.score IS NULL THEN 'inserted'
            WHEN winner.score IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
FROM latest_ratings stored FULL JOIN stream_latest_ratings winner USING (user_id, business_id)

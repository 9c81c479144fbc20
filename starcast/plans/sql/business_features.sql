SELECT business_id,
       CASE WHEN NOT isnan(stars) THEN stars END AS business_stars,
       review_count AS business_review_count,
       is_open AS business_is_open,
       CASE WHEN time_slots IS NOT NULL
            THEN TRY_CAST(coalesce(list_sum(map_values(time_slots)), 0) AS BIGINT) END AS checkin
FROM businesses FULL JOIN checkins USING (business_id)

-- uses: merge_rating_updates
SELECT business_id, count(*) AS n_raters, avg(score) AS mean_score, count(update_id) AS n_from_feed
FROM merge_rating_updates
GROUP BY business_id

-- uses: fallback_predictions
SELECT row_number() OVER (ORDER BY user_id, business_id) AS row_position,
       user_id, business_id, prediction
FROM fallback_predictions

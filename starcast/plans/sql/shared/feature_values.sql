-- uses: both_sides, business_features, user_features
SELECT side, line_no, user_id, business_id, score, feature,
       CAST(value AS DOUBLE) AS known,
       coalesce(avg(known) OVER (PARTITION BY side, feature), 0) AS fill_value,
       coalesce(known, fill_value) AS filled
FROM (
  SELECT *
  FROM both_sides
  LEFT JOIN business_features USING (business_id)
  LEFT JOIN user_features USING (user_id)
)
UNPIVOT INCLUDE NULLS (
  value FOR feature IN (COLUMNS(* EXCLUDE (side, line_no, user_id, business_id, score)))
)

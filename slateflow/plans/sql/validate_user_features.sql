-- Feature values that are null or outside [0, 1], one row per customer and feature.
WITH long AS (
  SELECT customerId, 'norm_offline_transactions' AS feature, norm_offline_transactions AS value FROM user_features
  UNION ALL SELECT customerId, 'norm_offline_atv', norm_offline_atv FROM user_features
  UNION ALL SELECT customerId, 'norm_online_transactions', norm_online_transactions FROM user_features
  UNION ALL SELECT customerId, 'norm_online_atv', norm_online_atv FROM user_features)
SELECT customerId, feature, value,
       CASE WHEN value IS NULL THEN 'null' ELSE 'out_of_range' END AS problem
FROM long WHERE value IS NULL OR value < 0 OR value > 1

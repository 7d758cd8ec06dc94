-- The six-value context vector of every slate entry and whether it is complete.
WITH e AS (
  SELECT customerId,
         unnest(map_keys(product_rankings)) AS position,
         unnest(map_values(product_rankings)) AS productCode
  FROM user_product_rankings),
x AS (
  SELECT e.customerId, e.position, e.productCode,
         [u.norm_offline_transactions, u.norm_offline_atv, u.norm_online_transactions,
          u.norm_online_atv, p.norm_global_popularity, p.norm_co_occurrence] AS features
  FROM e LEFT JOIN user_features u ON u.customerId = e.customerId
         LEFT JOIN product_matrices p ON p.productCode = e.productCode)
SELECT *, list_count(features) = 6 AS complete FROM x

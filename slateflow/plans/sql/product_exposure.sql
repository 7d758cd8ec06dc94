-- Per listed product: slates, entries, mean and best stored position.
WITH e AS (
  SELECT customerId,
         unnest(map_keys(product_rankings)) AS position,
         unnest(map_values(product_rankings)) AS productCode
  FROM user_product_rankings)
SELECT productCode, count(DISTINCT customerId) AS slates, count(*) AS entries,
       avg(position) AS avg_position, min(position) AS best_position
FROM e WHERE productCode IS NOT NULL GROUP BY productCode

-- Entries at stored positions 1..5.
SELECT * FROM (
  SELECT customerId,
         unnest(map_keys(product_rankings)) AS position,
         unnest(map_values(product_rankings)) AS productCode
  FROM user_product_rankings) e
WHERE position BETWEEN 1 AND 5

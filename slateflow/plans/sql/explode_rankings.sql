-- Every stored slate entry as (customerId, position, productCode).
SELECT customerId,
       unnest(map_keys(product_rankings)) AS position,
       unnest(map_values(product_rankings)) AS productCode
FROM user_product_rankings

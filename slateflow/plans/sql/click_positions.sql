-- Distinct events located at the first stored position of their product.
WITH ev AS (SELECT DISTINCT * FROM add_to_cart_data),
e AS (
  SELECT customerId,
         unnest(map_keys(product_rankings)) AS position,
         unnest(map_values(product_rankings)) AS productCode
  FROM user_product_rankings),
pos AS (SELECT customerId, productCode, min(position) AS position
        FROM e WHERE productCode IS NOT NULL GROUP BY customerId, productCode)
SELECT ev.event_id, ev.user_id AS customerId, ev.item_id AS productCode,
       pos.position AS click_position
FROM ev JOIN pos ON pos.customerId = ev.user_id AND pos.productCode = ev.item_id

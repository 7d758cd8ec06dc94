-- Distinct events naming a known product (catalog or any slate) and a customer with a slate.
WITH ev AS (SELECT DISTINCT * FROM add_to_cart_data),
listed AS (SELECT unnest(map_values(product_rankings)) AS productCode FROM user_product_rankings),
known AS (SELECT productCode FROM product_features
          UNION SELECT productCode FROM listed WHERE productCode IS NOT NULL)
SELECT event_id, user_id, item_id, event_time, received_time FROM ev
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
  AND item_id IN (SELECT productCode FROM known)
  AND user_id IN (SELECT customerId FROM user_product_rankings)

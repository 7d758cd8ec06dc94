-- Slate entries of customers with at least one add-to-cart event.
SELECT customerId,
       unnest(map_keys(product_rankings)) AS position,
       unnest(map_values(product_rankings)) AS productCode
FROM user_product_rankings
WHERE customerId IN (SELECT user_id FROM add_to_cart_data WHERE user_id IS NOT NULL)

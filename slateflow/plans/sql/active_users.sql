-- Distinct non-null customers of the add-to-cart log.
SELECT DISTINCT user_id AS customerId FROM add_to_cart_data WHERE user_id IS NOT NULL

-- The 20 products with the most distinct add-to-cart events (exact counts).
WITH ev AS (SELECT DISTINCT * FROM add_to_cart_data WHERE item_id IS NOT NULL)
SELECT item_id AS productCode, count(*) AS events FROM ev
GROUP BY item_id ORDER BY events DESC, productCode LIMIT 20

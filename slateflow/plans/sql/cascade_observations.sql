-- One row per (matched event, examined entry at or above the click) with its reward.
WITH ev AS (SELECT DISTINCT * FROM add_to_cart_data),
e AS MATERIALIZED (
  SELECT customerId,
         unnest(map_keys(product_rankings)) AS position,
         unnest(map_values(product_rankings)) AS productCode
  FROM user_product_rankings),
pos AS (SELECT customerId, productCode, min(position) AS position
        FROM e WHERE productCode IS NOT NULL GROUP BY customerId, productCode),
m AS MATERIALIZED (SELECT ev.event_id, ev.user_id, ev.item_id, pos.position AS click_position
      FROM ev JOIN pos ON pos.customerId = ev.user_id AND pos.productCode = ev.item_id)
SELECT m.event_id, m.user_id AS customerId, m.item_id AS clicked_product, m.click_position,
       e.position, e.productCode,
       CAST(CASE WHEN e.productCode = m.item_id THEN 1 ELSE 0 END AS INTEGER) AS reward
FROM m JOIN e ON e.customerId = m.user_id
WHERE e.position <= m.click_position AND e.productCode IS NOT NULL

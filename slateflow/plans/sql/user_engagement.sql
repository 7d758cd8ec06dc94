-- Per customer: distinct events, distinct products, matched clicks, mean position, time span.
WITH ev AS (SELECT DISTINCT * FROM add_to_cart_data WHERE user_id IS NOT NULL),
e AS (
  SELECT customerId,
         unnest(map_keys(product_rankings)) AS position,
         unnest(map_values(product_rankings)) AS productCode
  FROM user_product_rankings),
pos AS (SELECT customerId, productCode, min(position) AS position
        FROM e WHERE productCode IS NOT NULL GROUP BY customerId, productCode)
SELECT ev.user_id AS customerId, count(*) AS events, count(DISTINCT ev.item_id) AS distinct_products,
       count(pos.position) AS matched, avg(pos.position) AS avg_click_position,
       min(ev.event_time) AS first_event, max(ev.event_time) AS last_event
FROM ev LEFT JOIN pos ON pos.customerId = ev.user_id AND pos.productCode = ev.item_id
GROUP BY ev.user_id

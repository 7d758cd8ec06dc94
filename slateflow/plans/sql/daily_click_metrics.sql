-- Per UTC event day: events, matched clicks, mean click position, cascade CTR.
WITH ev AS (SELECT DISTINCT * FROM add_to_cart_data WHERE event_time IS NOT NULL),
e AS (
  SELECT customerId,
         unnest(map_keys(product_rankings)) AS position,
         unnest(map_values(product_rankings)) AS productCode
  FROM user_product_rankings),
pos AS (SELECT customerId, productCode, min(position) AS position
        FROM e WHERE productCode IS NOT NULL GROUP BY customerId, productCode),
located AS (
  SELECT CAST(timezone('UTC', ev.event_time) AS DATE) AS event_date, ev.user_id,
         pos.position AS click_position,
         (SELECT count(*) FROM e WHERE e.customerId = ev.user_id AND e.productCode IS NOT NULL
                                   AND e.position <= pos.position) AS cascade_len
  FROM ev LEFT JOIN pos ON pos.customerId = ev.user_id AND pos.productCode = ev.item_id)
SELECT event_date, count(*) AS events, count(click_position) AS matched,
       avg(click_position) AS avg_click_position,
       100.0 * count(click_position) / nullif(sum(CASE WHEN click_position IS NOT NULL THEN cascade_len END), 0) AS ctr
FROM located GROUP BY event_date

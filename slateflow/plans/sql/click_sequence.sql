-- Each customer's distinct events numbered by event_id.
WITH ev AS (SELECT DISTINCT * FROM add_to_cart_data)
SELECT event_id, user_id AS customerId, item_id AS productCode,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_id) AS INTEGER) AS click_sequence
FROM ev WHERE user_id IS NOT NULL

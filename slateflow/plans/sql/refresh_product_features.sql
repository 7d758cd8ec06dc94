WITH e AS (
    SELECT DISTINCT event_id, user_id, item_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day
    FROM add_to_cart_data WHERE item_id IN (SELECT productCode FROM product_features)
), baskets AS (
    SELECT DISTINCT user_id, day, item_id FROM e WHERE user_id IS NOT NULL AND day IS NOT NULL
), pairings AS (
    SELECT a.item_id, count(*) AS n FROM baskets a JOIN baskets b
    ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id GROUP BY a.item_id
), counted AS (
    SELECT p.productCode, (SELECT count(*) FROM e WHERE e.item_id = p.productCode) AS adds,
           coalesce(n, 0) AS pairings
    FROM product_features p LEFT JOIN pairings ON p.productCode = pairings.item_id
)
SELECT *, coalesce(adds / nullif(max(adds) OVER (), 0), 0)::DOUBLE AS norm_global_popularity,
       coalesce(pairings / nullif(max(pairings) OVER (), 0), 0)::DOUBLE AS norm_co_occurrence
FROM counted

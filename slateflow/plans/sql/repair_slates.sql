WITH entries AS (
    SELECT customerId, unnest(map_entries(product_rankings)) AS e FROM user_product_rankings
), kept AS (
    SELECT customerId, e.value AS product, min(e.key) AS position FROM entries
    WHERE e.value IN (SELECT productCode FROM product_features) GROUP BY ALL
), slates AS (
    SELECT customerId, list(product ORDER BY position) AS products FROM kept GROUP BY customerId
)
SELECT r.customerId,
       CASE WHEN product_rankings IS NULL THEN NULL
            ELSE map(range(1, 1 + coalesce(len(products), 0))::INT[], coalesce(products, []::VARCHAR[])) END
       AS product_rankings,
       coalesce(cardinality(product_rankings), 0)::INT - coalesce(len(products), 0)::INT AS removed
FROM user_product_rankings r LEFT JOIN slates ON r.customerId = slates.customerId

-- Slate defects, one row per customer and defect, with the entries showing it.
WITH e AS (
  SELECT customerId,
         unnest(map_keys(product_rankings)) AS position,
         unnest(map_values(product_rankings)) AS productCode
  FROM user_product_rankings),
rep AS (SELECT customerId, productCode, count(*) AS n FROM e
        WHERE productCode IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT customerId, 'null_map' AS defect, 0 AS entries FROM user_product_rankings WHERE product_rankings IS NULL
UNION ALL
SELECT customerId, 'empty_map', 0 FROM user_product_rankings
  WHERE product_rankings IS NOT NULL AND cardinality(product_rankings) = 0
UNION ALL
SELECT customerId, 'position_gap', cardinality(product_rankings) FROM user_product_rankings
  WHERE cardinality(product_rankings) > 0
    AND list_sort(map_keys(product_rankings)) <> range(1, CAST(cardinality(product_rankings) AS BIGINT) + 1)
UNION ALL
SELECT customerId, 'null_product', count(*) FROM e WHERE productCode IS NULL GROUP BY customerId
UNION ALL
SELECT customerId, 'repeated_product', sum(n) FROM rep GROUP BY customerId
UNION ALL
SELECT customerId, 'unknown_product', count(*) FROM e
  WHERE productCode IS NOT NULL AND productCode NOT IN (SELECT productCode FROM product_features)
  GROUP BY customerId

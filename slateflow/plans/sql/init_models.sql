-- Stored models unchanged plus a cold model for every catalog product without one.
SELECT productCode, norm_global_popularity, norm_co_occurrence,
       CAST(A_I AS DOUBLE[][]) AS A_I, CAST(b_i AS DOUBLE[]) AS b_i
FROM product_matrices
UNION ALL
SELECT productCode, norm_global_popularity, norm_co_occurrence,
       [[CASE WHEN i = j THEN 1.0 ELSE 0.0 END FOR j IN range(6)] FOR i IN range(6)] AS A_I,
       [0.0, 0.0, 0.0, 0.0, 0.0, 0.0] AS b_i
FROM product_features WHERE productCode NOT IN (SELECT productCode FROM product_matrices)

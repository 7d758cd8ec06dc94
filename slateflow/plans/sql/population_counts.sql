-- Feature rows, model rows and active customers with a non-empty slate.
SELECT (SELECT count(*) FROM user_features) AS users,
       (SELECT count(*) FROM product_matrices) AS products,
       (SELECT count(*) FROM user_product_rankings
        WHERE cardinality(product_rankings) > 0
          AND customerId IN (SELECT user_id FROM add_to_cart_data WHERE user_id IS NOT NULL)) AS reranked_users

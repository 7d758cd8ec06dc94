-- Customers and mean map size over the whole rankings table.
SELECT count(DISTINCT customerId) AS total_customers,
       avg(cardinality(product_rankings)) AS avg_products_per_customer
FROM user_product_rankings

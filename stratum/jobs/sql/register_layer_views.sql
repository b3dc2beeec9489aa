-- One registered silver view per table with its row count.
SELECT 'silver_sales_salesorderheader' AS view_name, count(*) AS row_count FROM sales_salesorderheader
UNION ALL
SELECT 'silver_sales_salesorderdetail' AS view_name, count(*) AS row_count FROM sales_salesorderdetail
UNION ALL
SELECT 'silver_sales_customer' AS view_name, count(*) AS row_count FROM sales_customer
UNION ALL
SELECT 'silver_person_person' AS view_name, count(*) AS row_count FROM person_person
UNION ALL
SELECT 'silver_person_address' AS view_name, count(*) AS row_count FROM person_address
UNION ALL
SELECT 'silver_sales_creditcard' AS view_name, count(*) AS row_count FROM sales_creditcard
UNION ALL
SELECT 'silver_sales_salesterritory' AS view_name, count(*) AS row_count FROM sales_salesterritory
UNION ALL
SELECT 'silver_person_countryregion' AS view_name, count(*) AS row_count FROM person_countryregion
UNION ALL
SELECT 'silver_person_stateprovince' AS view_name, count(*) AS row_count FROM person_stateprovince
UNION ALL
SELECT 'silver_purchasing_shipmethod' AS view_name, count(*) AS row_count FROM purchasing_shipmethod
UNION ALL
SELECT 'silver_production_product' AS view_name, count(*) AS row_count FROM production_product
UNION ALL
SELECT 'silver_sales_salesperson' AS view_name, count(*) AS row_count FROM sales_salesperson

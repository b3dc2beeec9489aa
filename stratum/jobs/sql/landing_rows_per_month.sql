-- Rows per table and month of modifieddate.
SELECT 'sales_salesorderheader' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM sales_salesorderheader GROUP BY 2
UNION ALL
SELECT 'sales_salesorderdetail' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM sales_salesorderdetail GROUP BY 2
UNION ALL
SELECT 'sales_customer' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM sales_customer GROUP BY 2
UNION ALL
SELECT 'person_person' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM person_person GROUP BY 2
UNION ALL
SELECT 'person_address' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM person_address GROUP BY 2
UNION ALL
SELECT 'sales_creditcard' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM sales_creditcard GROUP BY 2
UNION ALL
SELECT 'sales_salesterritory' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM sales_salesterritory GROUP BY 2
UNION ALL
SELECT 'person_countryregion' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM person_countryregion GROUP BY 2
UNION ALL
SELECT 'person_stateprovince' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM person_stateprovince GROUP BY 2
UNION ALL
SELECT 'purchasing_shipmethod' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM purchasing_shipmethod GROUP BY 2
UNION ALL
SELECT 'production_product' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM production_product GROUP BY 2
UNION ALL
SELECT 'sales_salesperson' AS table_name, strftime(modifieddate, '%Y-%m') AS month_key, count(*) AS rows FROM sales_salesperson GROUP BY 2

-- Greatest change timestamp and row count per table.
SELECT 'sales_salesorderheader' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM sales_salesorderheader
UNION ALL
SELECT 'sales_salesorderdetail' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM sales_salesorderdetail
UNION ALL
SELECT 'sales_customer' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM sales_customer
UNION ALL
SELECT 'person_person' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM person_person
UNION ALL
SELECT 'person_address' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM person_address
UNION ALL
SELECT 'sales_creditcard' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM sales_creditcard
UNION ALL
SELECT 'sales_salesterritory' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM sales_salesterritory
UNION ALL
SELECT 'person_countryregion' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM person_countryregion
UNION ALL
SELECT 'person_stateprovince' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM person_stateprovince
UNION ALL
SELECT 'purchasing_shipmethod' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM purchasing_shipmethod
UNION ALL
SELECT 'production_product' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM production_product
UNION ALL
SELECT 'sales_salesperson' AS table_name, max(modifieddate) AS high_water_mark, count(*) AS row_count FROM sales_salesperson

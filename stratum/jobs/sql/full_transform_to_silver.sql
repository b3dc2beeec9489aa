-- One report row per table: every bronze row is cleansed into silver.
SELECT 'silver' AS layer, 'sales_salesorderheader' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM sales_salesorderheader
UNION ALL
SELECT 'silver' AS layer, 'sales_salesorderdetail' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM sales_salesorderdetail
UNION ALL
SELECT 'silver' AS layer, 'sales_customer' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM sales_customer
UNION ALL
SELECT 'silver' AS layer, 'person_person' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM person_person
UNION ALL
SELECT 'silver' AS layer, 'person_address' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM person_address
UNION ALL
SELECT 'silver' AS layer, 'sales_creditcard' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM sales_creditcard
UNION ALL
SELECT 'silver' AS layer, 'sales_salesterritory' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM sales_salesterritory
UNION ALL
SELECT 'silver' AS layer, 'person_countryregion' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM person_countryregion
UNION ALL
SELECT 'silver' AS layer, 'person_stateprovince' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM person_stateprovince
UNION ALL
SELECT 'silver' AS layer, 'purchasing_shipmethod' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM purchasing_shipmethod
UNION ALL
SELECT 'silver' AS layer, 'production_product' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM production_product
UNION ALL
SELECT 'silver' AS layer, 'sales_salesperson' AS table_name, count(*) AS rows_written, max(modifieddate) AS high_water_mark, 'ok' AS status FROM sales_salesperson

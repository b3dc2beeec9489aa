-- Rows changed strictly after 2022-01-01 00:00:00, per table.
SELECT 'sales_salesorderheader' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM sales_salesorderheader
UNION ALL
SELECT 'sales_salesorderdetail' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM sales_salesorderdetail
UNION ALL
SELECT 'sales_customer' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM sales_customer
UNION ALL
SELECT 'person_person' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM person_person
UNION ALL
SELECT 'person_address' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM person_address
UNION ALL
SELECT 'sales_creditcard' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM sales_creditcard
UNION ALL
SELECT 'sales_salesterritory' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM sales_salesterritory
UNION ALL
SELECT 'person_countryregion' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM person_countryregion
UNION ALL
SELECT 'person_stateprovince' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM person_stateprovince
UNION ALL
SELECT 'purchasing_shipmethod' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM purchasing_shipmethod
UNION ALL
SELECT 'production_product' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM production_product
UNION ALL
SELECT 'sales_salesperson' AS table_name, count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') AS pending_rows,
       count(*) FILTER (WHERE modifieddate > TIMESTAMP '2022-01-01 00:00:00') > 0 AS has_pending FROM sales_salesperson

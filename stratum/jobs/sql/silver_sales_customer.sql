-- Customers: missing person and store ids become -1.
SELECT customerid, coalesce(personid, -1) AS personid, coalesce(storeid, -1) AS storeid,
       territoryid, rowguid, modifieddate, strftime(modifieddate, '%Y-%m') AS month_key
FROM sales_customer

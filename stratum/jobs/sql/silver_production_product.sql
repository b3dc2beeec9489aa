-- Products with open sale end dates closed at 2099-12-12.
SELECT productid, name, sellstartdate, coalesce(sellenddate, TIMESTAMP '2099-12-12 00:00:00') AS sellenddate,
       rowguid, modifieddate, strftime(modifieddate, '%Y-%m') AS month_key
FROM production_product

-- Salespeople: -1 for missing territory and quota; commission and sales amounts as fixed decimals.
SELECT businessentityid, coalesce(territoryid, -1) AS territoryid, coalesce(salesquota, -1) AS salesquota,
       bonus, TRY_CAST(commissionpct AS DECIMAL(10, 3)) AS commissionpct,
       TRY_CAST(salesytd AS DECIMAL(10, 2)) AS salesytd, TRY_CAST(saleslastyear AS DECIMAL(10, 2)) AS saleslastyear,
       rowguid, modifieddate, strftime(modifieddate, '%Y-%m') AS month_key
FROM sales_salesperson

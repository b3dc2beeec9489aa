-- The newest version of each order, selected columns.
SELECT salesorderid, status, revisionnumber, totaldue, modifieddate
FROM sales_salesorderheader
QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1

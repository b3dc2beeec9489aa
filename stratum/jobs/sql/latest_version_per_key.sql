-- The current version of each order: the row with the greatest modifieddate.
SELECT * FROM sales_salesorderheader
QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1

-- Every card twice.
SELECT * FROM sales_creditcard
UNION ALL
SELECT * FROM sales_creditcard

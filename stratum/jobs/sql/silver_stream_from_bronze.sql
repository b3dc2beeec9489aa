-- Order lines streamed into silver: every line once per occurrence, all columns.
SELECT *, strftime(modifieddate, '%Y-%m') AS month_key FROM sales_salesorderdetail

-- Order-header money values that do not fit decimal(10,2), one row per row and column.
SELECT salesorderid, modifieddate, column_name, original_value
FROM (
    SELECT salesorderid, modifieddate, 'subtotal' AS column_name, subtotal AS original_value FROM sales_salesorderheader
    UNION ALL
    SELECT salesorderid, modifieddate, 'taxamt', taxamt FROM sales_salesorderheader
    UNION ALL
    SELECT salesorderid, modifieddate, 'freight', freight FROM sales_salesorderheader
    UNION ALL
    SELECT salesorderid, modifieddate, 'totaldue', totaldue FROM sales_salesorderheader
)
WHERE original_value IS NOT NULL AND abs(round(original_value, 2)) >= 100000000

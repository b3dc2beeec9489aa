-- Units sold and discounted lines per product and line timestamp; each current line
-- counts once.
WITH d AS (
    SELECT productid, orderqty, specialofferid, modifieddate
    FROM sales_salesorderdetail
    QUALIFY row_number() OVER (PARTITION BY salesorderdetailid ORDER BY modifieddate DESC) = 1
)
SELECT p.productid AS product_id,
       upper(replace(p.name, 'ß', 'ss')) AS product_name,
       sum(d.orderqty) AS quantity_sales,
       count(*) FILTER (WHERE d.specialofferid <> 1) AS quantity_sales_discount,
       d.modifieddate
FROM d
JOIN production_product p ON p.productid = d.productid
GROUP BY p.productid, p.name, d.modifieddate

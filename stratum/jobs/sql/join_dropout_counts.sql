-- Facts each mart's inner joins drop, by reason: a NULL or -1 first join column, or
-- a join in the chain that finds no row.
WITH h AS (
    SELECT * FROM sales_salesorderheader
    QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY modifieddate DESC) = 1
), d AS (
    SELECT * FROM sales_salesorderdetail
    QUALIFY row_number() OVER (PARTITION BY salesorderdetailid ORDER BY modifieddate DESC) = 1
), c AS (
    SELECT customerid, coalesce(personid, -1) AS personid FROM sales_customer
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY modifieddate DESC) = 1
), p AS (
    SELECT businessentityid FROM person_person
    QUALIFY row_number() OVER (PARTITION BY businessentityid ORDER BY modifieddate DESC) = 1
), a AS (
    SELECT addressid, stateprovinceid FROM person_address
    QUALIFY row_number() OVER (PARTITION BY addressid ORDER BY modifieddate DESC) = 1
), cc AS (
    SELECT creditcardid FROM sales_creditcard
    QUALIFY row_number() OVER (PARTITION BY creditcardid ORDER BY modifieddate DESC) = 1
), classified AS (
    SELECT 'gold_sales_by_country' AS mart,
           CASE WHEN h.territoryid IS NULL OR h.territoryid = -1 THEN 'null_key'
                WHEN cr.countryregioncode IS NULL THEN 'no_match' END AS reason
    FROM h
    LEFT JOIN sales_salesterritory st ON st.territoryid = h.territoryid
    LEFT JOIN person_countryregion cr ON cr.countryregioncode = st.countryregioncode
    UNION ALL
    SELECT 'gold_sales_per_customer',
           CASE WHEN h.customerid IS NULL OR h.customerid = -1 THEN 'null_key'
                WHEN p.businessentityid IS NULL THEN 'no_match' END
    FROM h
    LEFT JOIN c ON c.customerid = h.customerid
    LEFT JOIN p ON p.businessentityid = c.personid
    UNION ALL
    SELECT 'gold_sales_per_employee',
           CASE WHEN coalesce(h.salespersonid, -1) = -1 THEN 'null_key'
                WHEN p.businessentityid IS NULL THEN 'no_match' END
    FROM h
    LEFT JOIN sales_salesperson sp ON sp.businessentityid = h.salespersonid
    LEFT JOIN p ON p.businessentityid = sp.businessentityid
    UNION ALL
    SELECT 'gold_sales_per_city_country',
           CASE WHEN h.shiptoaddressid IS NULL OR h.shiptoaddressid = -1 THEN 'null_key'
                WHEN cr.countryregioncode IS NULL THEN 'no_match' END
    FROM h
    LEFT JOIN a ON a.addressid = h.shiptoaddressid
    LEFT JOIN person_stateprovince s ON s.stateprovinceid = a.stateprovinceid
    LEFT JOIN person_countryregion cr ON cr.countryregioncode = s.countryregioncode
    UNION ALL
    SELECT 'gold_quantity_sales_per_ship_method',
           CASE WHEN h.shipmethodid IS NULL OR h.shipmethodid = -1 THEN 'null_key'
                WHEN sm.shipmethodid IS NULL THEN 'no_match' END
    FROM h
    LEFT JOIN purchasing_shipmethod sm ON sm.shipmethodid = h.shipmethodid
    UNION ALL
    SELECT 'gold_sales_per_card_type',
           CASE WHEN coalesce(h.creditcardid, -1) = -1 THEN 'null_key'
                WHEN cc.creditcardid IS NULL THEN 'no_match' END
    FROM h
    LEFT JOIN cc ON cc.creditcardid = h.creditcardid
    UNION ALL
    SELECT 'gold_quantity_sales_per_product',
           CASE WHEN d.productid IS NULL OR d.productid = -1 THEN 'null_key'
                WHEN pr.productid IS NULL THEN 'no_match' END
    FROM d
    LEFT JOIN production_product pr ON pr.productid = d.productid
)
SELECT mart, reason, count(*) AS dropped
FROM classified
WHERE reason IS NOT NULL
GROUP BY mart, reason

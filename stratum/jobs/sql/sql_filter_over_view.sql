-- Products with a list price of at least 250.
SELECT productid, name, listprice FROM production_product WHERE listprice >= 250
